"""Session windows that are written once when they close and stay exact with arbitrarily late data.

Rows ahead of the watermark go through Spark's ``session_window``, and each session is appended to ``closed_sessions``
when the watermark passes its end. Rows behind the watermark, which Spark would drop, are written in full to
``late_rows``. On read, closed sessions are combined with the open sessions in the state store, and sessions are
re-merged only for keys that have late rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, session_window, struct, to_date

from foresift.functions import quoted
from foresift.functions.dates import MICROSECOND, time_bucket, to_utc_instant
from foresift.functions.numeric import flag
from foresift.operators.skew import null_safe_join
from foresift.sources.keyed_table import BatchTable, DeduplicationStore
from foresift.sources.workspace import glob_paths
from foresift.streaming.runner import StreamJob, cached, get_checkpoint_location

# Merge sessions within each partition first, so a hot key shuffles a few sessions instead of all its rows.
SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _format_interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"


@dataclass(frozen=True)
class Sessionizer:
    """Groups rows whose ``time`` is at most ``gap`` apart into sessions per ``keys``, deduplicating on ``identity``.

    The watermark lags the latest event time by ``delay``. Each session has ``first`` and ``last`` timestamps and a
    row count ``n``.
    """

    folder: str
    keys: Sequence[str]
    identity: str
    time: str
    gap: timedelta
    delay: timedelta

    def job(self, stream_df: DataFrame) -> StreamJob:
        """Build the sessionization job for ``stream_df``. Its result is consistent whenever no batch is running."""
        events_df = stream_df.select(
            *self.keys, self.identity, to_utc_instant(self.time).alias("at")
        )
        on_time_df = events_df.withWatermark(
            "at", _format_interval(self.delay)
        ).dropDuplicates([self.identity, "at"])
        by_window = on_time_df.groupBy(
            *self.keys, session_window("at", _format_interval(self.gap))
        )
        closed_df = by_window.agg(
            F.min("at").alias("first"), F.max("at").alias("last"), count("*").alias("n")
        )
        closed_df = closed_df.drop("session_window")

        # Union all three branches into one query, so an anti join can identify the rows dropped by the watermark.
        branches = {
            "arrived": stream_df,
            "accepted": on_time_df.select(self.identity),
            "closed": closed_df,
        }
        struct_dfs = (
            df.select(struct(*map(quoted, df.columns)).alias(name))
            for name, df in branches.items()
        )
        changes_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            struct_dfs,
        )
        closed_table = BatchTable(
            stream_df.sparkSession, f"{self.folder}/closed_sessions", closed_df.schema
        )
        late_table = BatchTable(
            stream_df.sparkSession, f"{self.folder}/late_rows", stream_df.schema
        )
        dedup_store = DeduplicationStore(
            f"{self.folder}/seen", self.identity, to_date(self.time)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                arrived_df, accepted_df, sessions_df = (
                    batch_df.dropna(subset=name).select(f"{name}.*")
                    for name in branches
                )
                closed_table.append(sessions_df, batch_id)
                dropped_df = arrived_df.join(accepted_df, self.identity, "left_anti")
                late_table.append(dedup_store.unseen(dropped_df, batch_id), batch_id)
                dedup_store.add(arrived_df, batch_id)

        return StreamJob(
            changes_df,
            self.folder,
            write_batch,
            partial(self._corrected, closed_table, late_table),
            SESSION_WINDOW_SETTINGS,
        )

    def _open(self, spark: SparkSession) -> DataFrame | None:
        checkpoint_dir = get_checkpoint_location(self.folder)
        if not glob_paths(spark, f"{checkpoint_dir}/commits/[0-9]*"):
            return None
        operators_df = spark.read.load(checkpoint_dir, "state-metadata").filter(
            "operatorName LIKE 'sessionWindow%'"
        )
        state_df = spark.read.load(
            checkpoint_dir, "statestore", operatorId=operators_df.first()["operatorId"]
        )
        return state_df.select(
            *(col("value")[name] for name in (*self.keys, "min", "max", "count"))
        )

    def _corrected(self, closed_table: BatchTable, late_table: BatchTable) -> DataFrame:
        open_df = self._open(closed_table.spark)
        sessions_df = (
            closed_table.read()
            if open_df is None
            else closed_table.read().union(open_df)
        )
        # Rows in the same gap-sized time bucket share a session, so the time range bounds the partial sessions per key.
        by_bucket = late_table.read().groupBy(
            *self.keys, time_bucket(self.time, self.gap).alias("slot")
        )
        late_sessions_df = by_bucket.agg(
            *(to_utc_instant(agg_func(self.time)) for agg_func in (F.min, F.max)),
            count("*"),
        ).drop("slot")
        affected_keys_df = late_table.read().select(*self.keys).distinct()

        window_spec = Window.partitionBy(*self.keys).orderBy("first", "last")
        max_previous_end = F.max("last").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_sessions_df = null_safe_join(
            sessions_df, affected_keys_df, self.keys, "left_semi"
        ).union(late_sessions_df)
        flagged_df = partial_sessions_df.withColumn(
            "opens", flag(col("first") > max_previous_end + lit(self.gap))
        )
        by_session = flagged_df.withColumn(
            "session", F.sum("opens").over(window_spec)
        ).groupBy(*self.keys, "session")
        merged_df = by_session.agg(F.min("first"), F.max("last"), F.sum("n")).drop(
            "session"
        )
        return null_safe_join(
            sessions_df, affected_keys_df, self.keys, "left_anti"
        ).union(merged_df)
