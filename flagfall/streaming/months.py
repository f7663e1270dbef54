"""Monthly aggregates over late-arriving data: a continuously updated report and a ledger that closes each month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import (
    month_index_from_filename,
    month_index_from_timestamp,
)
from flagfall.operators.cleaning import with_duration
from flagfall.operators.features import is_kept, kept_trips, year_month
from flagfall.operators.frames import union_by_name
from flagfall.operators.measures import merge_sums, rounded_measure, get_sum_exprs
from flagfall.reports.standard import MONTHLY, with_labels
from flagfall.streaming.job import StreamJob, merge_into_snapshot
from flagfall.workspace import materialize

GRACE_MONTHS = 1


class LiveMonthlyReport(StreamJob):
    """Maintains the monthly report, including all late-arriving trips.

    Each batch upserts the months it has trips for. Unrounded sums are stored alongside the published columns, so
    rounding errors do not accumulate.
    """

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        trips = kept_trips(raw).select(
            *MONTHLY.keys, "total_amount", "fare_amount", "trip_distance"
        )
        return {
            "report": merge_into_snapshot(
                trips, self.table("report"), self._sum_months, self._merge_months
            )
        }

    def read(self) -> DataFrame:
        return (
            self.table("report")
            .read()
            .select(*MONTHLY.headings, *MONTHLY.measures)
            .orderBy(*MONTHLY.keys)
        )

    @staticmethod
    def _sum_months(trips: DataFrame) -> DataFrame:
        return trips.groupBy(*MONTHLY.keys).agg(
            *get_sum_exprs("trips", "revenue", "fares", "miles")
        )

    @staticmethod
    def _merge_months(sums: DataFrame) -> DataFrame:
        measure_exprs = {
            column: rounded_measure(measure)
            for column, measure in MONTHLY.measures.items()
        }
        return with_labels(merge_sums(sums, *MONTHLY.keys)).withColumns(measure_exprs)


class MonthlyBooks(StreamJob):
    """Books trips that arrive in the file for their pickup month or the next, and quarantines the rest.

    Progress is tracked by the month in the filename, never by trip timestamps, and files without a month are ignored.
    A month closes once the next month's file is ingested. Its booked totals are then final: if a file arrives out of
    filename order, its trips for closed months count as late. ``inbox`` reads all pending files in one batch, so they
    are booked as if they had arrived in filename order, regardless of modification time.
    """

    bytes_per_batch = None

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        records = with_duration(raw).withColumn(
            "month", when(is_kept(), month_index_from_timestamp("pickup_datetime"))
        )
        return {"books": records.writeStream.foreachBatch(self._book)}

    def set_aside(self) -> DataFrame:
        """Return quarantined trips with ``months_late`` and a ``reason``: ``late``, ``closed`` or ``future``."""
        return (
            self.table("set_aside")
            .read_all(self.table("books").latest_version())
            .drop("version")
        )

    def read(self) -> DataFrame:
        """Return booked, late and future trip counts and booked revenue per pickup month."""
        return self.table("books").read()

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to the ledger. Rejected records have a null ``month`` but still mark their file as received."""
        ledger = self.table("books")
        high_water_marks = ledger.notes(batch_id)
        sums = batch_df.groupBy("source_file", "month").agg(
            *get_sum_exprs("trips", "revenue")
        )
        dated_file_sums = materialize(
            sums.filter(month_index_from_filename("source_file").isNotNull())
        )
        high_water_marks_df = dated_file_sums.select(
            greatest(
                F.max("source_file"), lit(high_water_marks.get("last_name"))
            ).alias("last_name"),
            greatest(
                F.max(month_index_from_filename("source_file")),
                lit(high_water_marks.get("last_month")),
            ).alias("last_month"),
        )
        self.table("set_aside").publish(
            _classify_late_trips(batch_df, high_water_marks)
            .filter("reason IS NOT NULL")
            .drop("month"),
            batch_id + 1,
        )
        entries = union_by_name(
            [
                _entries(_classify_late_trips(dated_file_sums, high_water_marks)),
                *([ledger.read(batch_id)] if batch_id > 0 else []),
            ]
        )
        totals = entries.groupBy("year_month").agg(
            *(F.sum(name).alias(name) for name in entries.columns[1:])
        )
        ledger.publish(totals, batch_id + 1, notes=high_water_marks_df.first().asDict)


def _classify_late_trips(df: DataFrame, high_water_marks: dict) -> DataFrame:
    """Return rows for valid trips with ``months_late`` and a quarantine ``reason``, which is null if booked."""
    months_late = month_index_from_filename("source_file") - col("month")
    is_closed = col("month") + GRACE_MONTHS <= lit(high_water_marks.get("last_month"))
    is_out_of_order = col("source_file") <= lit(high_water_marks.get("last_name"))
    reason = (
        when(col("months_late") < 0, "future")
        .when(col("months_late") > GRACE_MONTHS, "late")
        .when(is_closed & is_out_of_order, "closed")
    )
    return (
        df.withColumn("months_late", months_late)
        .filter("months_late IS NOT NULL")
        .withColumn("reason", reason)
    )


def _entries(sums: DataFrame) -> DataFrame:
    """Convert per-file monthly sums into ledger entries."""
    reason = col("reason")
    trip_count = col("trips")
    return sums.select(
        year_month(),
        when(reason.isNull(), trip_count).otherwise(0).alias("booked_trips"),
        when(reason.isin("late", "closed"), trip_count)
        .otherwise(0)
        .alias("late_trips"),
        when(reason == "future", trip_count).otherwise(0).alias("future_trips"),
        when(reason.isNull(), col("revenue")).otherwise(0).alias("booked_revenue_usd"),
    )
