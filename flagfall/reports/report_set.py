"""Compute multiple standard reports in a single scan, without caching the trips.

The scan pre-aggregates trips into two small grouping sets: calendar keys and all other keys. Grouping by all keys at
once would be too high-cardinality for effective map-side aggregation. Each report is rolled up from one of the sets.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    when,
)

from flagfall.operators.frames import create_literal_df, union_by_name
from flagfall.operators.joins import with_pickup_zone
from flagfall.operators.measures import merge_sums, rounded_measure, get_sum_exprs
from flagfall.reports.standard import OVERALL, ZONE_KEYS, Report, with_labels
from flagfall.workspace import materialize

PUBLISHED_SUMS = (
    "trips",
    "revenue",
    "fares",
    "miles",
    "minutes",
    "tips",
    "tip_percentages",
    "known_tips",
)

# Maps each output column of the stacked table to its measure.
STACKED_MEASURES = {
    "trip_count": "trips",
    "total_revenue_usd": "revenue",
    "avg_fare_usd": "fare",
    "avg_distance_miles": "distance",
    "avg_duration_minutes": "duration",
    "avg_tip_usd": "tip",
    "avg_tip_percentage": "tip_percentage",
}

_CALENDAR_KEYS = ("pickup_year", "pickup_month", "pickup_day_num", "pickup_hour")


@dataclass(frozen=True)
class ReportSet:
    """Aggregated results for multiple reports.

    ``groups`` has one row per ``report`` and group, with a 1-based ``sort_order``, dimension columns and sums.
    """

    reports: Sequence[Report]
    groups: DataFrame

    @classmethod
    def over(
        cls,
        reports: Sequence[Report],
        trips: DataFrame,
        zones: DataFrame | None,
        sums: Sequence[str] = PUBLISHED_SUMS,
    ) -> Self:
        """Compute and materialize the report aggregates."""
        return cls(
            reports, materialize(build_report_groups(reports, trips, zones, sums))
        )

    def cut_to(self, reports: Sequence[Report]) -> Self:
        """Return the results for the same reports with lower row limits applied."""
        return type(self)(reports, _apply_row_limits(reports, self.groups))

    def rows(self) -> dict[Report, list[tuple]]:
        """Collect all reports in a single action, each with its output columns and sort order."""
        dimensions = dict.fromkeys(
            column for report in self.reports for column in report.headings
        )
        measure_names = (
            name for report in self.reports for name in report.measures.values()
        )
        measure_exprs = {
            name: rounded_measure(name).alias(name)
            for name in dict.fromkeys(measure_names)
        }
        collected_rows = self.groups.select(
            "report", "sort_order", *dimensions, *measure_exprs.values()
        ).collect()
        sorted_rows = sorted(collected_rows, key=lambda row: row.sort_order)
        return {
            report: [
                tuple(
                    row[name] for name in (*report.headings, *report.measures.values())
                )
                for row in sorted_rows
                if row.report == report.name
            ]
            for report in self.reports
        }

    def table(self, report: Report) -> DataFrame:
        """Return one report with its output columns and sort order. It is small enough for a single partition."""
        return report.publish(
            self.groups.filter(_is_in_reports([report]))
            .coalesce(1)
            .orderBy("sort_order")
        )

    def stacked(self) -> DataFrame:
        """Return all reports as one long-format table, with nulls for measures that a report does not include."""
        group_key = coalesce(
            *(
                when(_is_in_reports([report]), report.group_key())
                for report in self.reports
            )
        )
        measure_exprs = []
        for column, measure in STACKED_MEASURES.items():
            has_measure = _is_in_reports(
                report for report in self.reports if measure in report.measures.values()
            )
            measure_exprs.append(
                when(has_measure, rounded_measure(measure)).alias(column)
            )
        return self.groups.select(
            "report", group_key.alias("group_key"), "sort_order", *measure_exprs
        )


def build_report_groups(
    reports: Sequence[Report],
    trips: DataFrame,
    zones: DataFrame | None,
    sums: Sequence[str] = PUBLISHED_SUMS,
) -> DataFrame:
    """Build the ``groups`` DataFrame for a ``ReportSet``."""
    groups = _aggregate_by_report(reports, _cells(reports, trips, zones, sums))
    return with_labels(_apply_row_limits(reports, _rank_groups(reports, groups)))


def _cells(
    reports: Sequence[Report],
    trips: DataFrame,
    zones: DataFrame | None,
    sums: Sequence[str],
) -> DataFrame:
    """Pre-aggregate trips over both grouping sets, distinguished by the ``by_calendar`` flag."""
    other_keys = sorted(
        {key for report in reports for key in report.trip_keys} - set(_CALENDAR_KEYS)
    )
    partial_sums = trips.groupingSets(
        [_CALENDAR_KEYS, other_keys], *_CALENDAR_KEYS, *other_keys
    ).agg((grouping("pickup_hour") == 0).alias("by_calendar"), *get_sum_exprs(*sums))
    if any(report.needs_zones for report in reports):
        return with_pickup_zone(
            partial_sums, zones, *ZONE_KEYS, lit(True).alias("in_lookup"), how="left"
        )
    return partial_sums


def _aggregate_by_report(
    reports: Sequence[Report], partial_sums: DataFrame
) -> DataFrame:
    """Explode the partial sums to one row per applicable report, then aggregate by each report's own keys."""
    names = array_compact(
        array(
            *(when(_contributes_to_report(report), report.name) for report in reports)
        )
    )
    contributions = partial_sums.withColumn("report", explode(names))
    if OVERALL in reports:
        zero_row = create_literal_df(
            partial_sums.sparkSession,
            [(OVERALL.name, 0)],
            "report string, trips bigint",
        )
        contributions = union_by_name([contributions, zero_row])
    key_exprs = []
    for key in _get_grouping_keys(reports):
        uses_key = _is_in_reports(report for report in reports if key in report.keys)
        key_exprs.append(when(uses_key, col(key)).alias(key))
    return merge_sums(contributions, "report", *key_exprs)


def _rank_groups(reports: Sequence[Report], groups: DataFrame) -> DataFrame:
    trips_sort_key = when(
        _is_in_reports(report for report in reports if report.busiest_first),
        col("trips"),
    )
    rank_window = Window.partitionBy("report").orderBy(
        desc(trips_sort_key), *_get_grouping_keys(reports)
    )
    return groups.withColumn("sort_order", row_number().over(rank_window))


def _apply_row_limits(reports: Sequence[Report], ranked: DataFrame) -> DataFrame:
    for report in reports:
        if report.limit is not None:
            ranked = ranked.filter(
                ~_is_in_reports([report]) | (col("sort_order") <= report.limit)
            )
    return ranked


def _get_grouping_keys(reports: Sequence[Report]) -> list[str]:
    return list(dict.fromkeys(key for report in reports for key in report.keys))


def _is_in_reports(reports: Iterable[Report]) -> Column:
    return col("report").isin([report.name for report in reports])


def _contributes_to_report(report: Report) -> Column:
    """Return a predicate matching the pre-aggregated rows that roll up into the report."""
    if report.needs_zones:
        return col("in_lookup")
    return col("by_calendar") == set(report.keys).issubset(_CALENDAR_KEYS)
