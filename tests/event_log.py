"""Collect the executed plans and stage metrics for a block of code from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark settings required by :func:`recorded`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,"
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    }


@dataclass
class ExecutionMetrics:
    """Operator descriptions from every executed plan, with shuffle and I/O totals across all stages."""

    operators: list[str] = field(default_factory=list)
    shuffled_rows: int = 0
    bytes_read: int = 0
    bytes_written: int = 0


def _iter_operators(node: dict) -> Iterator[str]:
    yield node["simpleString"]
    for child in node["children"]:
        yield from _iter_operators(child)


def _total(stage: dict, metric: str) -> int:
    return sum(
        accumulable["Value"]
        for accumulable in stage["Accumulables"]
        if accumulable["Name"].endswith(metric)
    )


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture metrics for the Spark jobs submitted by this thread. They are populated when the block exits."""
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    job_label = uuid.uuid4().hex
    start_offset = log_path.stat().st_size
    metrics = ExecutionMetrics()
    stage_ids = set()
    spark.sparkContext.setJobDescription(job_label)
    try:
        yield metrics
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in filter(
            lambda raw_line: raw_line.startswith(b'{"Event"')
            and raw_line.endswith(b"\n"),
            log_file,
        ):
            if job_label.encode() in line:
                event = json.loads(line)
                stage_ids.update(event.get("Stage IDs", []))
                metrics.operators += (
                    _iter_operators(event["sparkPlanInfo"])
                    if "sparkPlanInfo" in event
                    else []
                )
            elif (
                b"StageCompleted" in line[:50]
                and (stage := json.loads(line)["Stage Info"])["Stage ID"] in stage_ids
            ):
                metrics.shuffled_rows += _total(stage, "write.recordsWritten")
                metrics.bytes_read += _total(stage, "input.bytesRead")
                metrics.bytes_written += _total(stage, "output.bytesWritten")
