"""Streams end up with the batch answer, whatever the order of arrival, the batches, and the stops in between."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foresift.sources.workspace import session_setting
from foresift.streaming import messages, requests
from foresift.streaming.runner import get_checkpoint_location, read_table_stream
from tests.support import assert_matches_sql, assert_rows_equal, read_pandas_table

PREDICTION_LOG_SOURCE = ("prediction_log", requests.REQUEST_SCHEMA)
STREAMS = {
    requests.stream_service_stats: (
        requests.service_statistics,
        *PREDICTION_LOG_SOURCE,
    ),
    requests.stream_sliding_accuracy: (
        requests.sliding_accuracy,
        *PREDICTION_LOG_SOURCE,
    ),
    requests.stream_user_sessions: (requests.user_sessions, *PREDICTION_LOG_SOURCE),
    requests.stream_late_requests: (requests.timely_requests, *PREDICTION_LOG_SOURCE),
    requests.stream_latest_score_upsert: (
        requests.latest_scores,
        *PREDICTION_LOG_SOURCE,
    ),
    messages.stream_message_assembly: (
        messages.chat_messages,
        "agent_events",
        messages.EVENT_SCHEMA,
    ),
    messages.stream_text_metrics: (
        messages.text_metrics,
        "support_posts",
        messages.POST_SCHEMA,
    ),
}


@pytest.fixture
def deliver(rough_dir, tmp_path):
    """Drop a new file of rows into the folder that a stream reads."""

    def write(name, rows):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{rough_dir}/{name}.parquet")
        )
        pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")

    return write


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_after_a_crash_between_storing_and_committing(
    spark, rough_dir, tmp_path, deliver, job
):
    build, name, schema = STREAMS[job]
    rows = pq.read_table(f"{rough_dir}/{name}.parquet").to_pylist()
    random.Random(1).shuffle(rows)

    def stream():
        return build(
            read_table_stream(spark, str(tmp_path), name, schema, files_per_batch=1),
            str(tmp_path / "out"),
        )

    def store_then_crash(batch, number):
        first.store(batch, number)
        raise RuntimeError("made-up crash")

    deliver(name, rows[0::3])
    first = stream()
    with pytest.raises(Exception, match="made-up crash"):
        replace(first, store=store_then_crash).catch_up()
    deliver(name, rows[1::3])
    deliver(name, rows[2::3])
    assert_matches_sql(job, stream().catch_up(), rough_dir)


def test_late_requests_go_to_the_side_table_whole_and_once(spark, rough_dir, tmp_path):
    requests.stream_late_requests(spark, rough_dir, str(tmp_path))
    log = read_pandas_table(rough_dir, "prediction_log")
    side = spark.read.parquet(
        f"{tmp_path}/timely_requests/late_requests/*/*"
    ).toPandas()
    assert list(side.columns) == list(log.columns)
    assert sorted(side["request_id"]) == sorted(
        set(log["request_id"][log["received_at"] - log["ts"] > timedelta(hours=1)])
    )


def test_a_request_weeks_late_is_counted_and_diverted_once_without_any_state(
    spark, tmp_path, deliver
):
    def request(number, sent, received):
        times = {
            "ts": datetime(2024, 1, sent),
            "received_at": datetime(2024, 1, received),
        }
        return {"request_id": number, "deployment_id": "d", **times}

    for rows in (
        [request(1, 1, 1)],
        [request(2, 20, 20)],
        [request(3, 1, 21), request(1, 1, 1)],
        [request(3, 1, 21)],
    ):
        deliver(PREDICTION_LOG_SOURCE[0], rows)
    stream = requests.timely_requests(
        read_table_stream(spark, str(tmp_path), *PREDICTION_LOG_SOURCE, 1),
        str(tmp_path / "out"),
    )
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 4
    assert_rows_equal(
        stream.result().selectExpr("day(hour_start)", "n_on_time", "n_late"),
        [(1, 1, 1), (20, 1, 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/late_requests/*/*").select("request_id"),
        [(3,)],
    )


def test_a_late_request_joins_two_sessions(spark, tmp_path, deliver):
    def arrive(*minutes):
        times = {n: datetime(2024, 1, 1) + timedelta(minutes=n) for n in minutes}
        deliver(
            PREDICTION_LOG_SOURCE[0],
            [
                {"request_id": n, "deployment_id": "d", "username": "u", "ts": ts}
                for n, ts in times.items()
            ],
        )
        stream = requests.user_sessions(
            read_table_stream(spark, str(tmp_path), *PREDICTION_LOG_SOURCE),
            str(tmp_path / "out"),
        )
        return stream.catch_up().select("n_requests", "long_session")

    assert_rows_equal(arrive(10, 70, 90), [(1, 0), (2, 0)])
    assert_rows_equal(arrive(40, 70), [(4, 1)])


def test_a_message_is_stored_at_its_first_event_and_then_updated(
    spark, tmp_path, deliver
):
    def arrive(*events):
        fields = ("event_id", "message_id", "event_type", "author_role", "delta_text")
        deliver(
            "agent_events",
            [
                dict(zip(fields, event), chat_id=1, ts=datetime(2024, 3, 1))
                for event in events
            ],
        )
        stored = messages.stream_message_assembly(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return stored.select("content", "author_role", "in_progress")

    # Made-up chat events.
    assert_rows_equal(
        arrive((3, "a", "CONTENT", None, "lo")), [("lo", "assistant", True)]
    )
    assert_rows_equal(
        arrive((1, "a", "START", "user", None), (2, "a", "CONTENT", None, "Hel")),
        [("Hello", "user", True)],
    )
    assert_rows_equal(
        arrive((4, "b", "START", "", None)),
        [("Hello", "user", False), ("", "assistant", True)],
    )


def test_state_holds_only_open_messages_and_late_events_still_count(
    spark, tmp_path, deliver
):
    def send(chat, *events):
        fields = ("event_id", "message_id", "event_type", "delta_text")
        return [
            dict(zip(fields, event), chat_id=chat, ts=datetime(2024, 3, 1))
            for event in events
        ]

    # Made-up chat events. Each batch abandons one message, starts another, and ends that of the batch before.
    late = send(
        0,
        (1, "lost", "CONTENT", "x"),
        (2, "lost", "CONTENT", "y"),
        (4, "whole", "CONTENT", "b"),
    )
    for chat in range(4):
        opening = send(chat, (1, "lost", "CONTENT", "x"), (3, "whole", "CONTENT", "a"))
        ending = (
            send(chat - 1, (5, "whole", "CONTENT", "c"), (6, "whole", "END", None))
            if chat
            else []
        )
        deliver("agent_events", opening + ending + (late if chat == 2 else []))
    events = read_table_stream(
        spark, str(tmp_path), "agent_events", messages.EVENT_SCHEMA, files_per_batch=1
    )
    stream = messages.chat_messages(
        events, str(tmp_path / "out"), linger=timedelta(milliseconds=1)
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        assert_rows_equal(
            stream.catch_up().select("content"),
            zip(["xy", "x", "x", "x", "abc", "ac", "ac", "a"]),
        )
    state = spark.read.format("statestore").option("stateVarName", "events")
    assert [
        state.load(get_checkpoint_location(stream.folder), batchId=batch).count()
        for batch in range(4)
    ] == [2, 2, 5, 2]


def test_closed_sessions_are_written_once_and_corrected_by_late_requests(
    spark, tmp_path, deliver
):
    start = datetime(2024, 1, 1)
    for minutes in ([0, 30, 90, 600], [30, 1200], [1210], [60, 90, 590, 1220], [60]):
        times = {n: start + timedelta(minutes=n) for n in minutes}
        deliver(
            PREDICTION_LOG_SOURCE[0],
            [
                {"request_id": n, "deployment_id": "d", "username": "u", "ts": ts}
                for n, ts in times.items()
            ],
        )
    stream = requests.user_sessions(
        read_table_stream(spark, str(tmp_path), *PREDICTION_LOG_SOURCE, 1),
        str(tmp_path / "out"),
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        query = stream.start(availableNow=True)
    query.awaitTermination()

    def spans(*sessions):
        return [
            (start + timedelta(minutes=first), start + timedelta(minutes=last), n)
            for first, last, n in sessions
        ]

    closed, late = (
        spark.read.parquet(f"{tmp_path}/out/{name}/*/*")
        for name in ("closed_sessions", "late_rows")
    )
    assert_rows_equal(
        closed.select("first", "last", "n"),
        spans((0, 30, 2), (90, 90, 1), (600, 600, 1)),
    )
    assert_rows_equal(late.select("request_id"), [(60,), (590,)])
    assert (
        late.columns
        == read_table_stream(spark, str(tmp_path), *PREDICTION_LOG_SOURCE).columns
    )
    result = stream.result().select("session_start", "session_end", "n_requests")
    assert_rows_equal(result, spans((0, 90, 4), (590, 600, 2), (1200, 1220, 3)))
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 3, 3]


@pytest.mark.parametrize(
    "job", [requests.stream_user_sessions, messages.stream_message_assembly]
)
def test_stateful_streams_of_no_rows(spark, tables_dir, job):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        assert job(spark, tables_dir(prediction_log=[], agent_events=[])).count() == 0
