"""Base class and idempotent sinks for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.functions.clock import month_index_from_timestamp
from flagfall.operators.frames import union_by_name
from flagfall.sources.sinks import require_no_path_overlap
from flagfall.stores.versions import MonthlyTable, VersionedTable, collect_months
from flagfall.streaming.inbox import MAX_BATCH_BYTES, read_trip_stream


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one folder and resumes from there on restart."""

    bytes_per_batch: int | None = MAX_BATCH_BYTES

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has written so far."""

    def inbox(self, path: str, **options) -> DataFrame:
        """Call ``read_trip_stream`` with this job's batch size. ``path`` must not overlap the job's folder."""
        require_no_path_overlap(self.spark, self.folder, path)
        return read_trip_stream(
            self.spark, path, bytes_per_batch=self.bytes_per_batch, **options
        )

    def start(self, raw: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job's queries on a raw stream with the given trigger, e.g. ``processingTime="10 minutes"``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(raw).items()
        ]

    def catch_up(self, raw: DataFrame) -> Self:
        """Process all available data, then stop."""
        queries = self.start(raw, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def table(self, name: str) -> VersionedTable:
        """Return the named table. Batch ``n`` writes version ``n + 1``, so a replay overwrites its own output."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def monthly_table(self, name: str) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.folder}/{name}")


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_to_files(rows: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table with exactly-once semantics. ``spark.read.parquet`` sees only committed batches."""
    return rows.writeStream.format("parquet").option("path", path)


def merge_into_snapshot(
    rows: DataFrame,
    table: VersionedTable,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Update a small table incrementally: ``summarize`` each batch and ``merge`` it with the previous snapshot.

    The table is the only state, which avoids a state file per shuffle partition and batch for a few dozen groups.
    Spark does not prune columns across this sink, so select the required ones first.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_snapshots = [table.read(batch_id)] if batch_id > 0 else []
        table.publish(
            merge(union_by_name([summarize(batch_df), *previous_snapshots])),
            batch_id + 1,
        )

    return rows.writeStream.foreachBatch(merge_batch)


def merge_by_month(
    updates_df: DataFrame,
    table: MonthlyTable,
    batch_id: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected months with ``merge(existing_df, updates_df)``. No other month is read or written."""
    with computed_once(updates_df):
        months = collect_months(updates_df)
        existing_df = (
            table.read(months, batch_id) if batch_id > 0 else updates_df.limit(0)
        )
        table.change(
            merge(existing_df, updates_df).hint("rebalance", "month"),
            months,
            batch_id + 1,
        )


def upsert_windows(
    windowed_df: DataFrame, table: MonthlyTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert each batch's updated window aggregates into a table partitioned by the month of ``window_start``."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            existing_df.join(updates_df, list(keys), "left_anti")
        )

    writer = windowed_df.withColumn(
        "month", month_index_from_timestamp("window_start")
    ).writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda updates_df, batch_id: merge_by_month(updates_df, table, batch_id, upsert)
    )
