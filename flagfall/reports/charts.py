"""Data for the five standard charts. Rendering is left to the dashboard tool."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flagfall.operators.frames import union_by_name
from flagfall.operators.measures import rounded_measure
from flagfall.reports.report_set import ReportSet
from flagfall.reports.standard import (
    HOURLY,
    MONTHLY,
    PASSENGER,
    PAYMENT,
    TOP_ZONES,
    Report,
)

CHARTED_ZONES = 10


class Series(NamedTuple):
    """A line or bar series that plots a report's measure, divided by ``unit``, against the ``label`` column."""

    chart: str
    name: str
    report: Report
    label: str
    measure: str = "trips"
    unit: int = 1


SERIES = (
    Series("hourly_trip_distribution", "trip_count", HOURLY, "pickup_hour"),
    Series(
        "hourly_trip_distribution",
        "total_revenue_usd",
        HOURLY,
        "pickup_hour",
        "revenue",
    ),
    Series(
        "monthly_revenue_trend",
        "revenue_millions",
        MONTHLY,
        "year_month",
        "revenue",
        unit=1_000_000,
    ),
    Series("payment_type_distribution", "trip_count", PAYMENT, "payment_type_name"),
    Series("passenger_count_analysis", "trip_count", PASSENGER, "passenger_count"),
    Series("top_pickup_zones", "trip_count", TOP_ZONES.top(CHARTED_ZONES), "zone_name"),
)


def build_chart_reports(trips: DataFrame, zones: DataFrame) -> ReportSet:
    """Build only the reports and aggregates that the charts need."""
    reports = list(dict.fromkeys(series.report for series in SERIES))
    return ReportSet.over(reports, trips, zones, ("trips", "revenue"))


def build_chart_points(report_set: ReportSet) -> DataFrame:
    """Return one row per chart, series and data point for the reports in ``report_set`` that have a chart."""
    report_names = {report.name for report in report_set.reports}
    return union_by_name(
        _build_series_points(report_set, series)
        for series in SERIES
        if series.report.name in report_names
    )


def _build_series_points(report_set: ReportSet, series: Series) -> DataFrame:
    groups = report_set.groups.filter(col("report") == series.report.name)
    if series.report.limit is not None:
        groups = groups.filter(col("sort_order") <= series.report.limit)
    label = col(series.label).cast("string")
    amount = rounded_measure(series.measure) / series.unit
    points = groups.select(
        lit(series.chart), lit(series.name), "sort_order", label, amount
    )
    return points.toDF("chart", "series", "sort_order", "label", "amount")
