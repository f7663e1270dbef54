"""Report measures, represented as additive sums and counts so that groups can be rolled up correctly.

``aggregate_trips`` aggregates kept trips, ``merge_sums`` rolls up the result, and ``measures`` derives totals and
means from it. Catalyst prunes the sums that a job does not use, along with their input columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from flagfall.functions.columns import ColumnOrName, built_once
from flagfall.functions.numbers import cents, finite_or_null

# Maps each mean to its (sum, count) columns. All other measures are plain sums.
MEANS = {
    "fare": ("fares", "trips"),
    "distance": ("miles", "trips"),
    "duration": ("minutes", "trips"),
    "tip": ("tips", "known_tips"),
    "tip_percentage": ("tip_percentages", "known_tips"),
    "finite_tip": ("finite_tips", "known_finite_tips"),
}


@built_once
def _build_sum_exprs() -> dict[str, Column]:
    finite_tip = finite_or_null("tip_amount")
    agg_exprs = {
        "trips": count("*"),
        "revenue": F.sum("total_amount"),
        "revenue_cents": F.sum(cents("total_amount")),
        "fares": F.sum("fare_amount"),
        "miles": F.sum("trip_distance"),
        "minutes": F.sum("trip_duration_min"),
        "tips": F.sum("tip_amount"),
        "tip_percentages": F.sum("tip_percentage"),
        "known_tips": count("tip_amount"),
        "finite_tips": F.sum(finite_tip),
        "known_finite_tips": count(finite_tip),
    }
    return {name: expr.alias(name) for name, expr in agg_exprs.items()}


def get_sum_exprs(*names: str) -> list[Column]:
    """Return the named aggregate expressions over kept trips, or all of them if no names are given."""
    return [_build_sum_exprs()[name] for name in names or _build_sum_exprs()]


def aggregate_trips(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate kept trips into one row of sums and counts per group."""
    return trips.groupBy(*keys).agg(*get_sum_exprs())


def get_merge_exprs(sums: DataFrame) -> list[Column]:
    """Return expressions that re-aggregate the sum and count columns present in ``sums``."""
    return [
        F.sum(name).alias(name) for name in sums.columns if name in _build_sum_exprs()
    ]


def merge_sums(sums: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up pre-aggregated sums to coarser grouping keys."""
    return sums.groupBy(*keys).agg(*get_merge_exprs(sums))


def measure(name: str) -> Column:
    """Return the named total or mean from pre-aggregated sums. A mean over no values is null."""
    return try_divide(*MEANS[name]) if name in MEANS else col(name)


def rounded_measure(name: str) -> Column:
    """Return a measure rounded half up to two decimals for reporting."""
    return F.round(measure(name), 2)


def measures(**measures_by_alias: str) -> list[Column]:
    """Return unrounded measure columns, each specified as ``alias="measure"``."""
    return [measure(name).alias(alias) for alias, name in measures_by_alias.items()]
