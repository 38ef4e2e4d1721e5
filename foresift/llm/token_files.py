"""Store a tokenized corpus as binary shards that support random access to individual tokens.

A corpus is a directory with ``shards/*.dac`` and a Parquet ``manifest`` that lists each shard with the global offset of
its first token. Only shards in the manifest are valid, because a retried task writes under new file names. A shard is
a sequence of little-endian arrays, each padded to 8 bytes: ``MAGIC``, the document count, the document ids, their null
mask, the token offsets, and the tokens as :class:`AddressableCodes`.

Tasks access the shards through ``pyarrow.fs``, so the directory may be on a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from foresift.llm.addressable_codes import AddressableCodes, ArrayReader
from foresift.llm.arrays import lengths_to_offsets, chunk_ranges, to_lists
from foresift.llm.documents import document_id, sanitized_text
from foresift.llm.tasks import chunks
from foresift.llm.tokenizer import Encoder, broadcast_encoder
from foresift.operators.ordered import running_totals
from foresift.operators.skew import shuffle_partitions
from foresift.sources.workspace import glob_paths, store

MAGIC = b"TOKDAC01"
TOKENS_PER_READ = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@dataclass(frozen=True)
class TokenShard:
    """A shard of consecutive documents. Document ``i`` has id ``doc_ids[i]`` and ``tokens`` from ``offsets[i]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: AddressableCodes

    @classmethod
    def open(cls, path: str) -> "TokenShard":
        """Open a shard without requiring Spark. Local files are memory-mapped, so only accessed pages are read."""
        fs, fs_path = _resolve_filesystem(path)
        with (
            pa.memory_map(fs_path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(fs_path)
        ) as source:
            reader = ArrayReader(source.read_buffer())
        if reader.take("u1", len(MAGIC)).tobytes() != MAGIC:
            raise ValueError(f"{path} is not a token shard.")
        [n_docs] = reader.take("<i8", 1)
        doc_ids = pa.array(reader.take("<i8", n_docs), mask=reader.take("?", n_docs))
        return cls(
            doc_ids, reader.take("<i8", n_docs + 1), AddressableCodes.read(reader)
        )

    def write(self, path: str) -> None:
        """Write the shard to a single file."""
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        header = [np.frombuffer(MAGIC, "u1"), np.array([len(self.doc_ids)], "<i8")]
        id_arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(False),
        ]
        with fs.open_output_stream(fs_path) as sink:
            for values in (
                *header,
                *id_arrays,
                self.offsets.astype("<i8"),
                *self.tokens.arrays(),
            ):
                sink.write(values.tobytes() + bytes(-values.nbytes % 8))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[TokenShard]:
    def build_shard(parts: list[tuple]) -> TokenShard:
        doc_ids, lengths, ids = zip(*parts)
        tokens = AddressableCodes.encode(np.concatenate(ids))
        return TokenShard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )

    buffer = []
    for chunk in chunks(batches):
        ids, offsets = encoder.ids(chunk["text"])
        buffer.append(
            (
                pa.concat_arrays([chunk["doc_id"]]),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], end_id),
            )
        )
        if sum(len(ids) for *_, ids in buffer) >= shard_tokens:
            yield build_shard(buffer)
            buffer = []
    if buffer:
        yield build_shard(buffer)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Encode each text, append ``end_id``, and write a new corpus to ``corpus_dir`` in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``n_docs``, ``n_tokens`` and ``start``. A shard is flushed soon after it reaches
    ``shard_tokens``, always at a document boundary. An empty text is encoded as just ``end_id``. Every row is written,
    including duplicates; rows with the same id are ordered deterministically by a hash of their text.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus.")
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx, shard in enumerate(
            _encode_shards(batches, get_encoder(), end_id, shard_tokens)
        ):
            file = f"shards/{TaskContext.get().partitionId():07d}-{shard_idx:06d}-{uuid.uuid4().hex[:12]}.dac"
            shard.write(f"{corpus_dir}/{file}")
            yield pa.record_batch(
                {
                    "file": [file],
                    "n_docs": [len(shard.doc_ids)],
                    "n_tokens": [len(shard.tokens)],
                }
            )

    order = [asc_nulls_last("doc_id"), "tie"]
    rows = docs.select(document_id(), sanitized_text()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    shard_stats = store(
        sorted_rows.mapInArrow(write_shards, "file string, n_docs long, n_tokens long")
    )
    cumulative = running_totals(shard_stats, [], ["file"], ["n_tokens"])
    cumulative.selectExpr(
        *shard_stats.columns, "n_tokens_running - n_tokens AS start"
    ).write.parquet(f"{corpus_dir}/manifest")
    return spark.read.parquet(f"{corpus_dir}/manifest")


def _read_corpus(
    spark: SparkSession,
    corpus_dir: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    col_name: str,
    col_type: str,
) -> DataFrame:
    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard.open(f"{corpus_dir}/{entry['file']}")
            for start, end in chunk_ranges(shard.offsets, TOKENS_PER_READ):
                offsets = shard.offsets[start : end + 1]
                values = build_column(
                    shard.tokens.between(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = [
                    shard.doc_ids[start:end],
                    offsets[:-1] + entry["start"],
                    np.diff(offsets),
                    values,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", col_name]
                )

    manifest = spark.read.parquet(f"{corpus_dir}/manifest")
    repartitioned = manifest.repartition(shuffle_partitions(manifest), "file")
    return repartitioned.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, {col_name} {col_type}"
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the token ``ids``."""
    return _read_corpus(
        spark,
        corpus_dir,
        lambda ids, offsets: to_lists(ids.astype(np.int64), offsets),
        "ids",
        "array<long>",
    )


def token_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace the ids with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = ids.astype("<u4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return _read_corpus(spark, corpus_dir, compute_checksums, "ids_crc32", "long")
