"""Streaming jobs that assemble chat messages from events and compute text quality metrics for posts."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    desc,
    element_at,
    exists,
    flatten,
    get,
    lead,
    sort_array,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from foresift.catalog import job
from foresift.functions import evaluate_once
from foresift.functions.dates import epoch_micros, to_utc_instant
from foresift.functions.text import wordlist_ratio, reading_ease
from foresift.operators.ranking import top_k_per_group
from foresift.operators.reshape import melt
from foresift.plans.corpus.conversations import NEGATIVE_WORDS, POST_SCHEMA
from foresift.sources.keyed_table import KeyedTable
from foresift.sources.workspace import resolve_job_folder
from foresift.streaming.runner import StreamJob, read_table_stream

EVENT_SCHEMA = """event_id long, chat_id long, message_id string, event_type string, author_role string,
    delta_text string, ts timestamp_ntz"""
MESSAGE_KEYS = ["chat_id", "message_id"]
EVENT_STATE_SCHEMA = "event_id long, event_type string, author_role string, delta_text string, micros long"
TERMINAL_EVENT_TYPES = ("END", "CHUNK")
DEFAULT_ROLE = "assistant"
# List state requires RocksDB. No-data micro-batches would prevent termination, so timers fire with the next data batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _with_progress_status(messages: DataFrame) -> DataFrame:
    """Mark a chat's latest message ``in_progress`` if it is unfinished and no other message has events after its start."""
    newest_first = [desc("last_event")]
    latest_df = top_k_per_group(
        messages.select(*MESSAGE_KEYS, "first_event", "last_event"),
        ["chat_id"],
        newest_first,
        2,
    )
    is_interrupted = lead("last_event").over(
        Window.partitionBy("chat_id").orderBy(*newest_first)
    ) > col("first_event")
    active_df = latest_df.withColumn("interrupted", is_interrupted).filter(
        "rank = 1 AND interrupted IS NOT TRUE"
    )
    return messages.join(
        active_df.select(*MESSAGE_KEYS, "rank"), MESSAGE_KEYS, "left"
    ).selectExpr(
        *MESSAGE_KEYS,
        "content",
        "author_role",
        "created_at",
        "n_events",
        "rank IS NOT NULL AND NOT finished AS in_progress",
    )


def _assemble_messages(parts: DataFrame) -> DataFrame:
    def deduplicate_events(sorted_events: Column) -> Column:
        return F.filter(
            sorted_events, lambda event, i: ~event.eqNullSafe(get(sorted_events, i - 1))
        )

    unique_events = evaluate_once(
        sort_array(flatten(collect_list("events"))), deduplicate_events
    )
    first_event = col("events")[0]
    last_event = element_at("events", -1)
    has_role = (first_event["event_type"] == "START") & (
        first_event["author_role"] != ""
    )
    text_deltas = F.filter(
        "events", lambda event: event["event_type"].isin("CONTENT", "CHUNK")
    )["delta_text"]
    return (
        parts.groupBy(*MESSAGE_KEYS)
        .agg(unique_events.alias("events"))
        .select(
            *MESSAGE_KEYS,
            array_join(text_deltas, "").alias("content"),
            when(has_role, first_event["author_role"])
            .otherwise(DEFAULT_ROLE)
            .alias("author_role"),
            timestamp_micros(first_event["micros"]).alias("created_at"),
            array_size("events").cast("long").alias("n_events"),
            first_event["event_id"].alias("first_event"),
            last_event["event_id"].alias("last_event"),
            exists(
                "events", lambda event: event["event_type"].isin(*TERMINAL_EVENT_TYPES)
            ).alias("finished"),
        )
    )


class OpenMessageProcessor(StatefulProcessor):
    """Buffers the events of each unfinished message in list state and emits all of them when a new event arrives.

    State is evicted on a terminal event, or by a timer once the message has been open for ``linger``. Events that
    arrive after eviction reopen the message with a new ``opened`` timestamp.
    """

    def __init__(self, linger: timedelta) -> None:
        self.linger = linger // timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Initialize the list state that buffers events."""
        self.handle, self.held = handle, handle.getListState(
            "events", f"opened long, {EVENT_STATE_SCHEMA}"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        """Process one message's events from the current micro-batch."""
        state_rows = list(self.held.get())
        opened_ms = (
            state_rows[0][0]
            if state_rows
            else timerValues.getCurrentProcessingTimeInMs()
        )
        seen_events = {tuple(state_row[1:]) for state_row in state_rows}
        new_events = {tuple(row[len(MESSAGE_KEYS) :]) for row in rows} - seen_events
        if any(event_type in TERMINAL_EVENT_TYPES for _, event_type, *_ in new_events):
            if state_rows:
                self.held.clear()
                self.handle.deleteTimer(opened_ms + self.linger)
        elif new_events:
            self.held.appendList([(opened_ms, *event) for event in new_events])
            if not state_rows:
                self.handle.registerTimer(opened_ms + self.linger)
        if new_events:
            yield Row(
                **dict(zip(MESSAGE_KEYS, key)),
                opened=opened_ms,
                events=[*seen_events, *new_events],
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: object
    ) -> Iterator[Row]:
        """Evict the state of a timed-out message. All its events have already been emitted."""
        self.held.clear()
        return iter(())


def chat_messages(
    events: DataFrame, folder: str, linger: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Assemble messages from START, CONTENT, CHUNK and END events, upserting them as events arrive.

    :class:`OpenMessageProcessor` keeps only unfinished messages in state, so batches need no table lookup. The table
    has one row per message, plus one each time an event reopens it after it ended or exceeded ``linger``.
    These rows are merged on read and their events sorted and deduplicated, so duplicate, out-of-order and late
    delivery do not affect the result.
    """
    event_cols = [
        "event_id",
        "event_type",
        "author_role",
        "delta_text",
        epoch_micros("ts").alias("micros"),
    ]
    valid_events_df = events.filter(
        col("event_type").isin("START", "CONTENT", *TERMINAL_EVENT_TYPES)
    )
    schema = f"chat_id long, message_id string, opened long, events array<struct<{EVENT_STATE_SCHEMA}>>"
    grouped_events = valid_events_df.select(*MESSAGE_KEYS, *event_cols).groupBy(
        *MESSAGE_KEYS
    )
    parts = grouped_events.transformWithState(
        OpenMessageProcessor(linger), schema, "Append", "ProcessingTime"
    )

    def get_table(spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{folder}/table", schema, [*MESSAGE_KEYS, "opened"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        get_table(batch_df.sparkSession).upsert(batch_df)

    stream_job = StreamJob(
        parts, folder, upsert_batch, get_table(events.sparkSession).read, STATE_SETTINGS
    )
    return stream_job.presented(_assemble_messages).presented(_with_progress_status)


def text_metrics(
    posts: DataFrame, folder: str, toxic_words: Sequence[str] = NEGATIVE_WORDS
) -> StreamJob:
    """Emit two timestamped metric rows for each post containing words: reading ease and ``toxic_words`` ratio."""
    metrics = {
        "flesch": reading_ease("body"),
        "toxicity": wordlist_ratio("body", toxic_words),
    }
    metric_cols = {
        name: {"created_at": to_utc_instant("created_at"), "metric_value": value}
        for name, value in metrics.items()
    }
    return StreamJob.appending(
        melt(
            posts.filter(col("body").rlike(r"\p{L}")),
            ["post_id"],
            "metric_name",
            metric_cols,
        ),
        folder,
    )


@job
def stream_message_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble streamed agent events into a chat message table, including unfinished messages."""
    events = read_table_stream(spark, data_dir, "agent_events", EVENT_SCHEMA)
    return chat_messages(
        events, f"{resolve_job_folder(spark, output_dir)}/chat_messages"
    ).catch_up()


@job
def stream_text_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append readability and toxicity scores for every streamed support post to a metrics table."""
    posts = read_table_stream(spark, data_dir, "support_posts", POST_SCHEMA)
    return text_metrics(
        posts, f"{resolve_job_folder(spark, output_dir)}/text_metrics"
    ).catch_up()
