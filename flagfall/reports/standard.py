"""Definitions of the eight standard reports. See ``report_set`` to compute several in a single scan."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from flagfall.functions.clock import format_month_index, weekday_name
from flagfall.functions.columns import has_column
from flagfall.operators.features import pickup_month
from flagfall.operators.joins import with_pickup_zone
from flagfall.operators.measures import merge_sums, rounded_measure, aggregate_trips

# Number of top pickup zones included in the analysis and in the export.
ANALYSIS_TOP_ZONES = 15
EXPORTED_TOP_ZONES = 20

ZONE_KEYS = ("borough", "zone_name")


@dataclass(frozen=True, eq=False)
class Report:
    """An aggregation of valid trips, with its output columns and sort order.

    Attributes:
        name: Report identifier, used when several reports are stacked into one table.
        file_name: Name of the exported CSV file.
        keys: Grouping columns, from the trips or their pickup zone.
        headings: Leading dimension columns in the output: grouping keys or labels derived by ``with_labels``.
        measures: Mapping of the remaining output columns to their measures.
        label: Dimension column that uniquely identifies a group, or ``None`` for the overall report.
        busiest_first: Whether to sort by descending trip count before the grouping keys.
        limit: Maximum number of output rows.
    """

    name: str
    file_name: str
    keys: tuple[str, ...]
    headings: tuple[str, ...]
    measures: Mapping[str, str]
    label: str | None
    busiest_first: bool = False
    limit: int | None = None

    @property
    def needs_zones(self) -> bool:
        return any(key in ZONE_KEYS for key in self.keys)

    @property
    def trip_keys(self) -> tuple[str, ...]:
        """Trip-level grouping keys. Zone reports group by location ID so only aggregates are joined to the lookup."""
        return ("pulocationid",) if self.needs_zones else self.keys

    @property
    def count_column(self) -> str:
        """Name of the output column that holds the trip count."""
        return next(
            column for column, measure in self.measures.items() if measure == "trips"
        )

    def top(self, limit: int) -> Self:
        """Return a copy of this report with the given row limit."""
        return replace(self, limit=limit)

    def over(self, trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
        """Compute this report on its own, reading only the required columns."""
        totals = aggregate_trips(trips, *self.trip_keys)
        if self.needs_zones:
            totals = merge_sums(with_pickup_zone(totals, zones, *ZONE_KEYS), *self.keys)
        if self.keys:
            totals = totals.orderBy(
                *([desc("trips")] if self.busiest_first else []), *self.keys
            )
        if self.limit is not None:
            totals = totals.limit(self.limit)
        return self.publish(with_labels(totals))

    def publish(self, labelled_totals: DataFrame) -> DataFrame:
        """Project the per-group totals to the report's output columns."""
        measure_exprs = (rounded_measure(measure) for measure in self.measures.values())
        return labelled_totals.select(*self.headings, *measure_exprs).toDF(
            *self.headings, *self.measures
        )

    def group_key(self) -> Column:
        """Return the group label as a string column."""
        return col(self.label).cast("string") if self.label else lit("all")


_REVENUE_MEASURES = {"total_revenue_usd": "revenue", "avg_fare_usd": "fare"}
_DISTANCE_MEASURES = {"avg_distance_miles": "distance"}
_TIP_MEASURES = {"avg_tip_usd": "tip", "avg_tip_percentage": "tip_percentage"}

OVERALL = Report(
    name="overall",
    file_name="overall_metrics.csv",
    keys=(),
    headings=(),
    measures={
        "total_trips": "trips",
        **_REVENUE_MEASURES,
        "avg_trip_distance_miles": "distance",
        "avg_trip_duration_minutes": "duration",
        **_TIP_MEASURES,
    },
    label=None,
)
HOURLY = Report(
    name="hourly",
    file_name="hourly_analysis.csv",
    keys=("pickup_hour",),
    headings=("pickup_hour",),
    measures={
        "trip_count": "trips",
        **_REVENUE_MEASURES,
        **_DISTANCE_MEASURES,
        "avg_duration_minutes": "duration",
    },
    label="pickup_hour",
)
DAILY = Report(
    name="daily",
    file_name="daily_analysis.csv",
    keys=("pickup_day_num",),
    headings=("pickup_day_num", "pickup_day_of_week"),
    measures={"trip_count": "trips", **_REVENUE_MEASURES, **_DISTANCE_MEASURES},
    label="pickup_day_of_week",
)
MONTHLY = Report(
    name="monthly",
    file_name="monthly_analysis.csv",
    keys=("pickup_year", "pickup_month"),
    headings=("pickup_year", "pickup_month", "year_month"),
    measures={"trip_count": "trips", **_REVENUE_MEASURES, **_DISTANCE_MEASURES},
    label="year_month",
)
PAYMENT = Report(
    name="payment",
    file_name="payment_analysis.csv",
    keys=("payment_type_name",),
    headings=("payment_type_name",),
    measures={"trip_count": "trips", **_REVENUE_MEASURES, **_TIP_MEASURES},
    label="payment_type_name",
    busiest_first=True,
)
PASSENGER = Report(
    name="passenger",
    file_name="passenger_analysis.csv",
    keys=("passenger_count",),
    headings=("passenger_count",),
    measures={"trip_count": "trips", **_REVENUE_MEASURES, **_DISTANCE_MEASURES},
    label="passenger_count",
)
TOP_ZONES = Report(
    name="top_zones",
    file_name="top_pickup_zones.csv",
    keys=("pulocationid", "borough", "zone_name"),
    headings=("location_id", "borough", "zone_name"),
    measures={"pickup_trip_count": "trips", **_REVENUE_MEASURES, **_DISTANCE_MEASURES},
    label="location_id",
    busiest_first=True,
    limit=EXPORTED_TOP_ZONES,
)
BOROUGH = Report(
    name="borough",
    file_name="borough_analysis.csv",
    keys=("borough",),
    headings=("borough",),
    measures={"total_trips": "trips", **_REVENUE_MEASURES, **_DISTANCE_MEASURES},
    label="borough",
    busiest_first=True,
)


def available_reports(
    trips: DataFrame, zones: DataFrame | None, top_zones: int = EXPORTED_TOP_ZONES
) -> list[Report]:
    """Return all eight reports, or six if the zone lookup or the pickup location column is missing."""
    reports = [OVERALL, HOURLY, DAILY, MONTHLY, PAYMENT, PASSENGER]
    if zones is not None and has_column(trips, "pulocationid"):
        reports += [TOP_ZONES.top(top_zones), BOROUGH]
    return reports


def with_labels(totals: DataFrame) -> DataFrame:
    """Derive label columns from the available keys after aggregation, so trips can be grouped by numeric keys."""
    labels = {}
    if "pickup_day_num" in totals.columns:
        labels["pickup_day_of_week"] = weekday_name("pickup_day_num")
    if "pickup_month" in totals.columns:
        labels["year_month"] = format_month_index(pickup_month())
    if has_column(totals, "pulocationid"):
        labels["location_id"] = col("pulocationid").cast("bigint")
    return totals.withColumns(labels) if labels else totals
