"""Split each group's concatenated text into fixed-size token chunks without materializing the concatenation.

A subword vocabulary starts a new token wherever whitespace follows a non-whitespace character. The concatenated text
can therefore be divided into units that are tokenized independently: a document without its trailing whitespace,
prefixed with all the whitespace that precedes it. A running total gives each unit's token offset within its group.
Spark computes the chunk windows that overlap the unit, and the unit is sliced at their token boundaries. A task never
has to concatenate more than one chunk's text at a time.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    expr,
    inline_outer,
    lit,
    make_valid_utf8,
    rtrim,
    size,
    struct,
    when,
)
from tokenizers import Tokenizer

from foresift.functions.arrays import ordered_concat
from foresift.functions.text import SPACES
from foresift.operators.ordered import running_totals
from foresift.operators.skew import shuffle_partitions
from foresift.sources.workspace import store

WORD_CACHE_SIZE = 500_000
ENCODE_BATCH_SIZE = 2048
# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD = re.compile(f"[{SPACES}]*+[^{SPACES}]+|[{SPACES}]+")
_PROBE_TEXT = "It's  one,\tof the:\n\n 2 Élan?\r\n漢 字; \xa0x.\n"

# Yields the token IDs and token end offsets (in characters) for each text.
Encoder = Callable[[list[str]], Iterator[tuple[list[int], tuple[int, ...]]]]


def _build_json_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism because each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: (
        (enc.ids, tuple(end for _, end in enc.offsets))
        for enc in tokenizer.encode_batch(texts)
    )


def _build_rank_encoder(definition: str, split: str) -> Encoder:
    """Build a tiktoken encoder from a ``definition`` with one Base64-encoded token and its rank per line."""
    fields = definition.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    encoding = tiktoken.Encoding(
        "ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}
    )
    char_counts = {
        rank: len(token.translate(None, _CONTINUATION_BYTES))
        for token, rank in ranks.items()
    }
    return lambda texts: (
        (ids, tuple(accumulate(map(char_counts.get, ids))))
        for ids in map(encoding.encode_ordinary, texts)
    )


class SubwordOffsets:
    """Computes token boundary offsets in a text, caching the result for each distinct word."""

    def __init__(
        self, suffix: str, definition: str, split: str = BYTE_LEVEL_SPLIT
    ) -> None:
        self._encode = (
            _build_json_encoder(definition)
            if suffix == ".json"
            else _build_rank_encoder(definition, split)
        )
        self._known: dict[str, tuple[int, ...]] = {}
        text_ids, *ids_per_word = (
            ids for ids, _ in self._encode([_PROBE_TEXT, *_WORD.findall(_PROBE_TEXT)])
        )
        if text_ids != list(chain(*ids_per_word)):
            raise ValueError(
                "The vocabulary must start a new token wherever white space follows a visible character."
            )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return sum(map(len, self._by_word(_WORD.findall(text))))

    def cuts(self, text: str) -> list[int]:
        """Return token boundary offsets, including both ends. A character belongs to the token with its first byte."""
        words = _WORD.findall(text)
        token_ends = self._by_word(words)
        word_starts = np.repeat(
            np.cumsum([0, *map(len, words)])[:-1],
            np.fromiter(map(len, token_ends), int),
        )
        return [
            0,
            *(word_starts + np.fromiter(chain.from_iterable(token_ends), int))[
                :-1
            ].tolist(),
            len(text),
        ]

    def _by_word(self, words: list[str]) -> list[tuple[int, ...]]:
        cached_ends = list(map(self._known.get, words))
        cache_misses, new_entries = (
            list({word for word, cached in zip(words, cached_ends) if cached is None}),
            {},
        )
        for start in range(0, len(cache_misses), ENCODE_BATCH_SIZE):
            batch = cache_misses[start : start + ENCODE_BATCH_SIZE]
            new_entries |= {
                word: token_ends
                for word, (_, token_ends) in zip(batch, self._encode(batch))
            }
        # Frequent words tend to appear early, so stop caching when full instead of evicting.
        if len(self._known) < WORD_CACHE_SIZE:
            self._known |= new_entries
        return [
            new_entries[word] if cached is None else cached
            for word, cached in zip(words, cached_ends)
        ]


def _units(documents: DataFrame) -> DataFrame:
    """Build the ``unit`` texts that form each group's concatenated text when ordered by ``unit_no``.

    Only whitespace moves between documents.
    """
    trimmed = documents.withColumn("body", rtrim("text", lit(SPACES)))
    suffixes = trimmed.selectExpr(
        "_group",
        "_order",
        "substr(text, length(body) + 1) AS tail",
        "int(body <> '') AS visible",
    )
    numbered = running_totals(
        store(suffixes).withColumn("one", lit(1)),
        ["_group"],
        ["_order"],
        ["visible", "one"],
    )
    numbered = store(numbered.withColumnRenamed("visible_running", "unit_no"))
    whitespace = expr("tail || IF(one_running < one_total, ' ', '')")
    prefixes = numbered.groupBy("_group", (col("unit_no") + 1).alias("unit_no")).agg(
        ordered_concat(whitespace, ["_order"], "").alias("lead")
    )
    unit_index = (
        numbered.filter("visible = 1")
        .select("_group", "_order", "unit_no")
        .join(prefixes, ["_group", "unit_no"], "full")
    )
    # Tokenization runs right after this join, so fix the partition count to stop AQE coalescing small partitions.
    repartitioned = unit_index.repartition(
        shuffle_partitions(unit_index), "_group", "_order"
    ).hint("shuffle_hash")
    units = repartitioned.join(trimmed.drop("text"), ["_group", "_order"], "left")
    return units.selectExpr(
        "_group", "unit_no", "concat_ws('', lead, body) AS unit"
    ).filter("unit <> ''")


def token_chunks(
    documents: DataFrame,
    text_col: str,
    group_col: str,
    order: str,
    vocabulary_path: str,
    budget: int,
    overlap: int = 0,
    split: str = BYTE_LEVEL_SPLIT,
) -> DataFrame:
    """Chunk each group's texts by token count, as if concatenated in ``order`` with single spaces.

    Returns ``group_col``, ``chunk_no``, ``n_tokens`` and ``chunk_text``. Chunks hold ``budget`` tokens of the
    concatenated text and share ``overlap`` tokens with the previous chunk. Chunking stops at the first chunk that
    reaches the end. Characters are never split, and without overlap the chunks reconstruct the concatenated text.
    ``order`` must be unique within a group. Null texts are dropped, and an empty concatenation produces no chunks.

    ``vocabulary_path`` is read on the driver. It is either a ``.json`` file from the tokenizers library or a
    ``.tiktoken`` rank file, which uses ``split`` as its pre-tokenization pattern. Special tokens are treated as
    ordinary text. A vocabulary whose tokens extend from a non-whitespace character into whitespace is rejected.
    """
    if not 0 <= overlap < budget:
        raise ValueError(
            f"The overlap must be at least 0 and below the budget, got {overlap} and {budget}."
        )
    path = Path(vocabulary_path)
    step = budget - overlap
    if path.suffix not in (".json", ".tiktoken"):
        raise ValueError(
            f"Chunking needs a .json or .tiktoken vocabulary, not {path.name}."
        )
    definition = path.suffix, path.read_text(encoding="utf-8"), split
    SubwordOffsets(*definition)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def get_tokenizer() -> SubwordOffsets:
        if "built" not in broadcast_vocab.value:
            broadcast_vocab.value["built"] = SubwordOffsets(
                *broadcast_vocab.value["definition"]
            )
        return broadcast_vocab.value["built"]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "n",
                pa.array(
                    [get_tokenizer().count(unit.as_py()) for unit in batch["unit"]]
                ),
            )

    @arrow_udf("array<string>")
    def slice_units(units: pa.Array, windows: pa.Array) -> pa.Array:
        def slice_unit(unit: str, spans: list[dict]) -> list[str]:
            offsets = get_tokenizer().cuts(unit)
            return [
                unit[offsets[span["start"]] : offsets[span["end"]]] for span in spans
            ]

        results = [
            unit and slice_unit(unit, spans)
            for unit, spans in zip(units.to_pylist(), windows.to_pylist())
        ]
        return pa.array(results, pa.list_(pa.string()))

    # Wrap the group and order keys in structs to make joins on them null-safe.
    keys = (
        struct(col(name).alias("value")).alias(alias)
        for alias, name in (("_group", group_col), ("_order", order))
    )
    units = _units(
        documents.select(*keys, make_valid_utf8(text_col).alias("text")).dropna(
            subset="text"
        )
    )
    with_counts = store(
        units.mapInArrow(count_tokens, f"{units.schema.toDDL()}, n long"), "zstd"
    )

    # A unit with no tokens is assigned to the chunk of the preceding token.
    chunk_ranges = running_totals(
        with_counts.drop("unit"), ["_group"], ["unit_no"], ["n"]
    ).selectExpr(
        *("_group", "unit_no", "n", "n_running - n AS before"),
        f"greatest(n_total - {budget} + {step} - 1, 0) DIV {step} AS last_chunk",
        f"least(greatest(n_running - 1, 0) DIV {step}, last_chunk) AS high",
        f"IF(n = 0, high, greatest(before - {budget} + {step}, 0) DIV {step}) AS low",
    )
    bounds = f"greatest(no * {step} - before, 0) AS start, least(no * {step} + {budget} - before, n) AS end"
    windows = chunk_ranges.selectExpr(
        "_group",
        "unit_no",
        f"transform(sequence(low, high), no -> struct(no, {bounds})) AS w",
    )
    spans_chunks = size("w") > 1
    slices = when(
        spans_chunks, slice_units(when(spans_chunks, col("unit")), "w")
    ).otherwise(array("unit"))
    sliced = with_counts.join(windows, ["_group", "unit_no"]).withColumn(
        "piece", slices
    )
    exploded = sliced.select(
        "_group", "unit_no", inline_outer(arrays_zip("w", "piece"))
    )
    return exploded.groupBy(
        col("_group.value").alias(group_col), expr("int(w.no) AS chunk_no")
    ).agg(
        expr("int(sum(w.end - w.start)) AS n_tokens"),
        ordered_concat("piece", ["unit_no"], "").alias("chunk_text"),
    )
