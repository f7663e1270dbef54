"""Imputation for trips rejected only because their passenger count or distance is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnan, isnull, when

from flagfall.functions.columns import quoted
from flagfall.operators.features import ROUTE_KEYS, kept_trips, filter_trips_with_route
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import (
    AMOUNT_BUCKET_WIDTH,
    compute_distribution,
    percentile,
)
from flagfall.workspace import materialize

# Maps each column that can be imputed to its label in ``repaired_fields``.
REPAIRABLE_COLUMNS = {"passenger_count": "passengers", "trip_distance": "distance"}


def repaired_trips(raw: DataFrame) -> DataFrame:
    """Impute null, NaN or 0 in ``REPAIRABLE_COLUMNS`` with the route median and return the records that become valid.

    Medians are exact, use the lower middle value for even counts, and are computed from valid trips only. Negative
    and other out-of-range values are not repaired.
    """
    valid_df = kept_trips(raw)
    dtypes = {name.lower(): data_type for name, data_type in raw.dtypes}
    repaired_fields = concat_ws(
        ",",
        *(
            when(_is_missing_or_zero(name), label)
            for name, label in REPAIRABLE_COLUMNS.items()
        ),
    )
    imputed_cols = {
        name: when(
            _is_missing_or_zero(name), col(f"usual_{name}").cast(dtypes[name])
        ).otherwise(col(name))
        for name in REPAIRABLE_COLUMNS
    }
    repaired_df = (
        raw.filter(repaired_fields != "")
        .join(broadcast_if_small(materialize(_route_medians(valid_df))), ROUTE_KEYS)
        .withColumns(imputed_cols | {"repaired_fields": repaired_fields})
    )
    return kept_trips(repaired_df).select(
        *map(quoted, valid_df.columns), "repaired_fields"
    )


def _is_missing_or_zero(name: str) -> Column:
    return isnull(name) | isnan(name) | (col(name) == 0)


def _route_medians(trips: DataFrame) -> DataFrame:
    """Compute the median passenger count and distance for each route in a single scan."""
    value_cols = [col(name).cast("double").alias(name) for name in REPAIRABLE_COLUMNS]
    long_df = filter_trips_with_route(trips).unpivot(
        ROUTE_KEYS, value_cols, "field", "amount"
    )
    grouped = compute_distribution(
        long_df, [*ROUTE_KEYS, "field"], "amount", AMOUNT_BUCKET_WIDTH
    ).groupBy(*ROUTE_KEYS, "field")
    pivot_exprs = (
        F.max(when(col("field") == name, col("median"))).alias(f"usual_{name}")
        for name in REPAIRABLE_COLUMNS
    )
    return (
        grouped.agg(percentile(50).alias("median"))
        .groupBy(*ROUTE_KEYS)
        .agg(*pivot_exprs)
    )
