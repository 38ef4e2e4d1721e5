"""Shared utilities for streaming jobs: file stream sources and incremental table updates.

Spark's state store holds only in-progress state, such as an open session or an incomplete message. All other state is
persisted in tables, and each micro-batch reads only the part it affects. Results therefore stay exact with arbitrarily
late data, and memory usage does not grow over the lifetime of the stream.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from foresift.functions import ColumnOrName
from foresift.sources.keyed_table import BatchTable, KeyedTable, DeduplicationStore
from foresift.sources.workspace import session_setting

# Limits the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 16 * 2**30


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``<data_dir>/<table_name>.parquet``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # Use a glob so that the path can be either a single file or a directory.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}")
    )


def get_checkpoint_location(folder: str) -> str:
    """Return the checkpoint directory for the job in ``folder``."""
    return f"{folder}/progress"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``changes``) with its micro-batch writer (``store``) and output reader (``result``).

    Spark checkpoints under ``folder`` and replays at most the last batch after a restart. Writes are idempotent,
    which gives exactly-once semantics. ``settings`` are session config overrides that apply only to this stream.
    """

    changes: DataFrame
    folder: str
    store: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def accumulating(
        cls,
        stream_df: DataFrame,
        folder: str,
        keys: Sequence[ColumnOrName],
        measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
    ) -> "StreamJob":
        """Create a job that incrementally aggregates the stream into one row per key.

        Each measure is an (aggregate function, input column) pair. The function must also be able to merge its own
        partial results.
        """

        def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            agg_exprs = (
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
            return (
                batch_df.groupBy(*keys)
                .agg(*agg_exprs)
                .withColumn("batch", lit(batch_id).cast("long"))
            )

        key_cols = stream_df.select(*keys).columns
        schema = aggregate_batch(stream_df, 0).schema

        def get_table(spark: SparkSession) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/table", schema, key_cols)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = get_table(batch_df.sparkSession)
            with cached(aggregate_batch(batch_df, -1)) as updates_df:
                merge_exprs = (
                    agg_func(col(name)).alias(name)
                    for name, (agg_func, _) in measures.items()
                )
                combined_df = updates_df.unionByName(table.lookup(updates_df))
                merged_df = combined_df.groupBy(*key_cols).agg(
                    *merge_exprs, F.max("batch").alias("batch")
                )
                # Skip rows that already have this batch ID: the batch was applied to them before a restart.
                table.upsert(
                    merged_df.filter(col("batch") < batch_id).withColumn(
                        "batch", lit(batch_id).cast("long")
                    )
                )

        return cls(
            stream_df,
            folder,
            upsert_batch,
            lambda: get_table(stream_df.sparkSession).read().drop("batch"),
        )

    @classmethod
    def appending(cls, stream_df: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends every row of the stream to a table."""
        table = BatchTable(stream_df.sparkSession, f"{folder}/table", stream_df.schema)
        return cls(stream_df, folder, table.append, table.read)

    def once_per(self, id_col: str, day: Column) -> "StreamJob":
        """Return a copy of this job that deduplicates on ``id_col``. Duplicates must have the same ``day``."""
        dedup_store = DeduplicationStore(f"{self.folder}/seen", id_col, day)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                dedup_store.unseen(batch_df, batch_id).select(batch_df.columns)
            ) as deduplicated_df:
                self.store(deduplicated_df, batch_id)
                dedup_store.add(deduplicated_df, batch_id)

        return replace(self, store=write_batch)

    def presented(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of this job that applies ``transform`` whenever its result is read."""
        return replace(self, result=lambda: transform(self.result()))

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.changes.writeStream.trigger(**trigger).foreachBatch(self.store)
        with ExitStack() as stack:
            for name, value in self.settings.items():
                stack.enter_context(
                    session_setting(self.changes.sparkSession, name, value)
                )
            return writer.option(
                "checkpointLocation", get_checkpoint_location(self.folder)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
