"""Capture I/O, shuffle and broadcast metrics for a block of code from the Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    rows_read: int = 0
    rows_written: int = 0
    bytes_written: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    most_rows_into_a_task: int = 0
    most_rows_broadcast: int = 0


@contextmanager
def capture_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Aggregate metrics over all tasks run within the block. Values are populated only after the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = TaskMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        lines = Path(log_dir, "log").read_text().split("\n")
        metrics.most_rows_broadcast = max(_parse_broadcast_row_counts(lines), default=0)
        for line in lines:
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                task := json.loads(line).get("Task Metrics")
            ):
                metrics.rows_read += task["Input Metrics"]["Records Read"]
                metrics.rows_written += task["Output Metrics"]["Records Written"]
                metrics.bytes_written += task["Output Metrics"]["Bytes Written"]
                metrics.bytes_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.rows_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_rows_read = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics.most_rows_into_a_task = max(
                    metrics.most_rows_into_a_task, shuffle_rows_read
                )


def _parse_broadcast_row_counts(lines: list[str]) -> Iterator[int]:
    accumulator_ids = set()
    for line in lines:
        if '"nodeName":"BroadcastExchange"' in line:
            accumulator_ids.update(
                _find_broadcast_accumulator_ids(json.loads(line)["sparkPlanInfo"])
            )
        elif 'SparkListenerDriverAccumUpdates"' in line:
            yield from (
                row_count
                for acc_id, row_count in json.loads(line)["accumUpdates"]
                if acc_id in accumulator_ids
            )


def _find_broadcast_accumulator_ids(plan: dict) -> Iterator[int]:
    if plan["nodeName"] == "BroadcastExchange":
        yield from (
            metric["accumulatorId"]
            for metric in plan["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in plan["children"]:
        yield from _find_broadcast_accumulator_ids(child)
