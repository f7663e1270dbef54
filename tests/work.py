"""Collect task metrics from the Spark event log. Unlike a query plan, the log also covers intermediate jobs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class Task:
    """Metrics for one task: rows read (from files, cache or shuffles), rows written, and whether it ran a sort."""

    rows_read: int
    rows_written: int
    sorts: bool


@dataclass
class ExecutionMetrics:
    """Location and output row count of each file scan, total shuffle rows written, and per-task metrics."""

    scans: list[tuple[str, int]] = field(default_factory=list)
    shuffled_rows: int = 0
    tasks: list[Task] = field(default_factory=list)

    def rows_read(self, path_fragment: str) -> int:
        return sum(
            row_count for location, row_count in self.scans if path_fragment in location
        )

    def largest_sort(self) -> int:
        """Return the largest input row count among tasks that ran a sort."""
        return max((task.rows_read for task in self.tasks if task.sorts), default=0)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for the enclosed block. The yielded object is populated when the block exits."""
    log_name = uuid4().hex
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    events = [json.loads(line) for line in (folder / log_name).read_text().splitlines()]
    locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _iter_scan_metrics(event["sparkPlanInfo"])
    )
    sort_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in _iter_sort_metrics(event["sparkPlanInfo"])
    }
    for task in (event for event in events if "Task Metrics" in event):
        metrics.shuffled_rows += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        accumulators = task["Task Info"]["Accumulables"]
        metrics.scans += [
            (locations[acc["ID"]], int(acc["Update"]))
            for acc in accumulators
            if acc["ID"] in locations
        ]
        task_metrics = task["Task Metrics"]
        has_sort = any(acc["ID"] in sort_ids for acc in accumulators)
        rows_read = (
            task_metrics["Input Metrics"]["Records Read"]
            + task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
        metrics.tasks.append(
            Task(rows_read, task_metrics["Output Metrics"]["Records Written"], has_sort)
        )


def _iter_scan_metrics(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the output row count accumulator ID and the location of each Parquet scan in a plan."""
    if node["nodeName"].startswith("Scan parquet"):
        [row_count_metric] = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield row_count_metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _iter_scan_metrics(child)


def _iter_sort_metrics(node: dict) -> Iterator[int]:
    """Yield the peak memory accumulator ID of each Sort node in a plan."""
    if node["nodeName"] == "Sort":
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "peak memory"
        )
    for child in node["children"]:
        yield from _iter_sort_metrics(child)
