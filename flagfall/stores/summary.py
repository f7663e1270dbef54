"""A daily per-zone summary table, updated incrementally as files are republished, without rescanning all trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct

from flagfall.operators.features import kept_trips, pickup_date, pickup_month
from flagfall.operators.measures import measures, get_merge_exprs, get_sum_exprs
from flagfall.stores.deliveries import DeliveryStore
from flagfall.stores.versions import MonthlyTable, collect_months

GROUP = ("month", "pickup_date", "pulocationid")
SUMS = ("trips", "revenue", "fares", "finite_tips", "known_finite_tips")


class DailyZoneSummary:
    """Trip count, revenue, average fare and average tip per pickup date and zone, partitioned by month.

    Each group stores every source file's contribution to its sums. A new revision replaces its file's contributions
    in the months where the old or new revision has trips; no other month is read or written. Nothing is subtracted,
    so rounding errors do not accumulate, and a group with no remaining trips is dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._contributions = DeliveryStore(
            spark, f"{path}/contributions", _contributions_by_file
        )
        self._summary = MonthlyTable(spark, f"{path}/summary")

    def refresh(self, raw: DataFrame) -> None:
        """Ingest new files and newer revisions, cleaning and aggregating only their records."""
        self._contributions.load(raw)
        versions = self._summary.versions
        latest_run = self._contributions.last_run()
        applied_run = versions.notes(versions.latest_version()).get("run", 0)
        if applied_run == latest_run:
            return
        changed_files = (
            self._contributions.ledger()
            .filter(col("loaded_in_run") > applied_run)
            .select("source_file")
        )
        contributions = self._contributions.read(changed_files)
        months = collect_months(contributions)
        if applied_run:
            months |= collect_months(
                self._contributions.read(changed_files, applied_run)
            )
            existing_df = self._summary.read(months).select(*GROUP, inline("shares"))
            contributions = existing_df.join(
                changed_files, "source_file", "left_anti"
            ).unionByName(contributions.drop("revision"))
        contributions_expr = collect_list(struct("source_file", *SUMS)).alias("shares")
        summary_df = contributions.groupBy(*GROUP).agg(
            *get_merge_exprs(contributions), contributions_expr
        )
        self._summary.change(
            summary_df.hint("rebalance", "month"),
            months,
            notes=lambda: {"run": latest_run},
        )

    def read(self) -> DataFrame:
        measure_exprs = measures(
            trip_count="trips",
            total_revenue_usd="revenue",
            avg_fare_usd="fare",
            avg_tip_usd="finite_tip",
        )
        return self._summary.read().select(
            "pickup_date", "pulocationid", *measure_exprs
        )


def _contributions_by_file(raw: DataFrame) -> DataFrame:
    grouped = kept_trips(raw).groupBy(
        "source_file", pickup_month(), pickup_date(), "pulocationid"
    )
    sums = grouped.agg(*get_sum_exprs(*SUMS))
    return sums.hint("rebalance", "source_file")
