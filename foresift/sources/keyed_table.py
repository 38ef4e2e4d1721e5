"""Upserts and exactly-once appends on plain Parquet folders, for clusters without a table format."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from foresift.functions import quoted
from foresift.operators.ranking import first_per_group
from foresift.operators.skew import null_safe_join, shuffle_partitions
from foresift.sources.workspace import (
    glob_paths,
    materialize_with_size_stats,
    read_file,
    scratch,
    write_file,
)


def _list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else spark.createDataFrame([], schema).limit(0)
    )


class BatchTable:
    """An append-only table with one folder per batch. Batches become visible on commit and are never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: str | int) -> bool:
        """Append ``df`` unless ``batch_id`` is already committed, and return whether it was written."""
        if _list_committed_folders(self.spark, f"{self.path}/batch-{batch_id}/*"):
            return False
        df.write.parquet(f"{self.path}/batch-{batch_id}/attempt-{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame:
        """Read all committed batches."""
        attempt_by_batch = {
            folder.rpartition("/")[0]: folder
            for folder in _list_committed_folders(self.spark, f"{self.path}/batch-*/*")
        }
        return _read_folders(self.spark, list(attempt_by_batch.values()), self.schema)


class DeduplicationStore:
    """Tracks the IDs seen across batches, partitioned by ``day``, which must be the same for all duplicates of a row.

    Each batch reads only the partitions for its own days, so arbitrarily late data is handled without a full scan.
    """

    def __init__(self, path: str, id_col: str, day: Column):
        self.path = path
        self.identity = id_col
        self.day = coalesce(unix_date(day), lit(0))

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``batch_df`` by ID and drop IDs already seen in batches before ``batch_id``."""
        spark = batch_df.sparkSession
        deduped_df = batch_df.dropDuplicates([self.identity])
        days = batch_df.agg(collect_set(self.day)).first()[0] if batch_id else []
        folders = (
            glob_paths(spark, f"{self.path}/day={{{','.join(map(str, days))}}}")
            if days
            else []
        )
        if not folders:
            return deduped_df
        return deduped_df.join(
            spark.read.parquet(*folders).filter(col("batch") < batch_id),
            self.identity,
            "left_anti",
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record a batch's IDs as seen. Safe to retry: repeated calls do not affect :meth:`unseen`."""
        ids_df = batch_df.select(
            self.identity,
            lit(batch_id).cast("long").alias("batch"),
            self.day.alias("day"),
        )
        ids_df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            self.path
        )


@dataclass(frozen=True)
class _Bucket:
    """Bucket metadata: the approximate number of ``rows``, including superseded ones, and the data ``folders``."""

    rows: int = 0
    folders: Sequence[str] = ()


def _modulus(bucket: int) -> int:
    return 1 << bucket.bit_length() - 1


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size.

    Keys are hashed into buckets: for a power of two m, bucket m + r holds the keys with ``hash % m == r``. An upsert
    adds one partition folder to each affected bucket. A bucket that would exceed ``max_folders`` or twice
    ``bucket_rows`` is compacted to remove superseded rows, and split if more than ``bucket_rows`` remain. This bounds
    bucket size as the table grows, and lookups read only the buckets for the requested keys.

    Data files are immutable. An upsert commits by writing a manifest of all active folders, so the previous snapshot
    remains readable if a job fails. Concurrent writers are not supported.

    For each key, the row with the greatest ``newest_by`` values is kept, with ties resolved by the latest upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_folders: int = 16,
        bucket_rows: int = 250_000,
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.max_folders = max_folders
        self.bucket_rows = bucket_rows

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys. The first upsert creates the table."""
        version, buckets = self._latest()
        typed_df = df.select(
            *map(self._typed, self.schema.names),
            lit(version + 1).cast("long").alias("_version"),
        )
        with scratch(self.spark):
            changes_df = materialize_with_size_stats(typed_df)
            counts = self._counts(changes_df, buckets)
            ids_to_compact = [
                bucket_id
                for bucket_id, new_row_count in counts.items()
                if self._is_due(buckets[bucket_id], new_row_count)
            ]
            if ids_to_compact:
                needs_compaction = self._bucket(buckets).isin(ids_to_compact)
                compacted_df = self._winners(
                    self._stored(buckets, ids_to_compact).union(
                        changes_df.filter(needs_compaction)
                    )
                )
                changes_df = materialize_with_size_stats(
                    compacted_df.union(changes_df.filter(~needs_compaction))
                )
                buckets, counts = buckets | dict.fromkeys(
                    ids_to_compact, _Bucket()
                ), self._counts(changes_df, buckets)
            if counts:
                self._commit(changes_df, version + 1, *self._split(buckets, counts))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only the matching buckets."""
        _, buckets = self._latest()
        matching_buckets = (
            self._counts(keys_df, buckets) if len(buckets) > 1 else buckets
        )
        matched_df = null_safe_join(
            self._stored(buckets, matching_buckets),
            keys_df.select(self.keys),
            self.keys,
            "left_semi",
        )
        return self._winners(matched_df).drop("_version")

    def read(self) -> DataFrame:
        """Return the current row for every key. Only buckets with multiple folders require a shuffle."""
        _, buckets = self._latest()
        ids_to_merge = {
            bucket_id
            for bucket_id, bucket in buckets.items()
            if len(bucket.folders) > 1
        }
        merged_df = self._winners(self._stored(buckets, ids_to_merge))
        return (
            self._stored(buckets, buckets.keys() - ids_to_merge)
            .union(merged_df)
            .drop("_version")
        )

    def superseded_folders(self) -> list[str]:
        """List folders not in the current manifest. They are safe to delete once no read or upsert is running."""
        active_folders = {
            folder for bucket in self._latest()[1].values() for folder in bucket.folders
        }
        all_folders = glob_paths(self.spark, f"{self.path}/rows/*/_bucket=*")
        return [
            folder
            for folder in all_folders
            if "/".join(folder.split("/")[-3:]) not in active_folders
        ]

    def _latest(self) -> tuple[int, dict[int, _Bucket]]:
        commit_markers = glob_paths(self.spark, f"{self.path}/versions/*.done")
        if not commit_markers:
            return 0, {1: _Bucket()}
        manifest = json.loads(
            read_file(self.spark, commit_markers[-1].removesuffix(".done") + ".json")
        )
        return manifest["version"], {
            int(bucket_id): _Bucket(**bucket)
            for bucket_id, bucket in manifest["buckets"].items()
        }

    def _typed(self, name: str) -> Column:
        return (
            col(quoted(name)).cast(self.schema.toNullable()[name].dataType).alias(name)
        )

    def _bucket(self, bucket_ids: Collection[int]) -> Column:
        """Build the bucket ID expression. Hashes are uniformly distributed, so there are few distinct moduli."""
        key_hash = xxhash64(*map(self._typed, self.keys))
        *smaller_moduli, max_modulus = sorted(set(map(_modulus, bucket_ids)))
        candidates = {
            modulus: modulus + pmod(key_hash, lit(modulus))
            for modulus in [*smaller_moduli, max_modulus]
        }
        unsplit_ids = [bucket_id for bucket_id in bucket_ids if bucket_id < max_modulus]
        return coalesce(
            *(
                when(candidates[m].isin(unsplit_ids), candidates[m])
                for m in smaller_moduli
            ),
            candidates[max_modulus],
        )

    def _counts(self, df: DataFrame, bucket_ids: Collection[int]) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(bucket_ids)).count().collect())

    def _is_due(self, bucket: _Bucket, new_row_count: int) -> bool:
        is_full = (
            len(bucket.folders) >= self.max_folders
            or bucket.rows + new_row_count > 2 * self.bucket_rows
        )
        return bool(bucket.folders) and is_full

    def _split(
        self, buckets: dict[int, _Bucket], counts: dict[int, int]
    ) -> tuple[dict[int, _Bucket], dict[int, int]]:
        """Split new or compacted buckets in half until each estimated row count is at most ``bucket_rows``."""
        buckets, counts = dict(buckets), dict(counts)
        while oversized_ids := [
            bucket_id
            for bucket_id, n in counts.items()
            if n > self.bucket_rows and not buckets[bucket_id].folders
        ]:
            for bucket_id in oversized_ids:
                child_ids = bucket_id + _modulus(bucket_id), bucket_id + 2 * _modulus(
                    bucket_id
                )
                buckets |= dict.fromkeys(child_ids, buckets.pop(bucket_id))
                counts |= dict.fromkeys(child_ids, counts.pop(bucket_id) // 2)
        return buckets, counts

    def _commit(
        self,
        changes_df: DataFrame,
        version: int,
        buckets: dict[int, _Bucket],
        counts: dict[int, int],
    ) -> None:
        folder = f"rows/{version:010d}-{uuid.uuid4().hex}"
        num_partitions = min(len(counts), shuffle_partitions(changes_df))
        bucketed_df = changes_df.withColumn(
            "_bucket", self._bucket(buckets)
        ).repartition(num_partitions, "_bucket")
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        for partition_path in glob_paths(self.spark, f"{self.path}/{folder}/_bucket=*"):
            bucket_id = int(partition_path.rpartition("=")[2])
            row_count, folders = astuple(buckets[bucket_id])
            buckets[bucket_id] = _Bucket(
                row_count + counts[bucket_id],
                [*folders, f"{folder}/_bucket={bucket_id}"],
            )
        manifest = {
            "version": version,
            "buckets": {
                bucket_id: asdict(bucket) for bucket_id, bucket in buckets.items()
            },
        }
        write_file(
            self.spark,
            f"{self.path}/versions/{version:010d}.json",
            json.dumps(manifest).encode(),
        )
        write_file(self.spark, f"{self.path}/versions/{version:010d}.done", b"")

    def _stored(
        self, buckets: Mapping[int, _Bucket], bucket_ids: Collection[int]
    ) -> DataFrame:
        folders = [
            f"{self.path}/{folder}"
            for bucket_id in bucket_ids
            for folder in buckets[bucket_id].folders
        ]
        return _read_folders(
            self.spark,
            folders,
            StructType([*self.schema, StructField("_version", LongType())]),
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(
            versions_df,
            self.keys,
            [desc(name) for name in (*self.newest_by, "_version")],
        )
