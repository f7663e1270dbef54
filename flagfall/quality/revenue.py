"""Revenue audits: fare component discrepancies, reversals, and reconciliation of breakdowns to the grand total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    rint,
    struct,
    try_sum,
    when,
)

from flagfall.functions.clock import month_index_from_timestamp
from flagfall.functions.columns import has_column
from flagfall.functions.numbers import finite_or_null, two_decimals
from flagfall.operators.bloom import with_bloom_match_flag
from flagfall.operators.cleaning import with_duration
from flagfall.operators.features import is_kept, pickup_month, with_year_month
from flagfall.operators.frames import create_literal_df
from flagfall.reports.report_set import ReportSet
from flagfall.reports.standard import (
    BOROUGH,
    DAILY,
    HOURLY,
    MONTHLY,
    OVERALL,
    PASSENGER,
    PAYMENT,
)
from flagfall.sources.layouts import SURCHARGE_COLUMNS

FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    *SURCHARGE_COLUMNS,
)

# A reversal matches the trip it cancels on these columns, with the total negated.
REVERSAL_KEY = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "total_amount",
)

BREAKDOWNS = (HOURLY, DAILY, MONTHLY, PAYMENT, PASSENGER, BOROUGH)


def compute_fare_discrepancies(trips: DataFrame) -> DataFrame:
    """Count and sum, in cents, the discrepancies between totals and their components, per vendor and month.

    Null and non-finite components are treated as 0. Surcharges from newer schemas are included when present.
    Tips, tolls and extras are not validated, so a discrepancy in cents can overflow a 64-bit integer. Such a trip
    is still counted as over or under, but the sums for its group are null.
    """
    amounts = {
        name: coalesce(finite_or_null(name), lit(0))
        for name in FARE_COMPONENTS
        if has_column(trips, name)
    }
    total_cents, *component_cents = (
        rint(two_decimals(name) * 100) for name in ("total_amount", *amounts)
    )
    discrepancies = trips.withColumns(amounts).withColumn(
        "gap", total_cents - sum(component_cents)
    )
    gap_cents = col("gap")

    def try_sum_cents(amount: Column) -> Column:
        return when(
            F.max(F.abs(gap_cents)) < 2.0**63, try_sum(amount.try_cast("bigint"))
        )

    audit_df = discrepancies.groupBy("vendorid", pickup_month()).agg(
        count("*").alias("trip_count"),
        count_if(gap_cents > 0).alias("over_trips"),
        count_if(gap_cents < 0).alias("under_trips"),
        try_sum_cents(gap_cents).alias("net_gap_cents"),
        try_sum_cents(F.abs(gap_cents)).alias("abs_gap_cents"),
    )
    return with_year_month(audit_df)


def get_charges_and_reversals(raw: DataFrame) -> DataFrame:
    """Return the ``REVERSAL_KEY`` of valid trips and reversals, with absolute totals and an ``is_reversal`` flag."""
    is_reversal = col("total_amount") < 0
    return (
        with_duration(raw)
        .filter(is_reversal | is_kept())
        .withColumns(
            {"is_reversal": is_reversal, "total_amount": F.abs("total_amount")}
        )
        .select(*REVERSAL_KEY, "is_reversal")
    )


def compute_net_revenue(raw: DataFrame) -> DataFrame:
    """Compute monthly revenue before and after reversals. Each reversal cancels at most one matching trip.

    Reversals are rare, so an initial scan builds a Bloom filter of their keys. Only trips that pass the filter are
    shuffled by key, then counted with the reversals rather than joined. The rest are aggregated map-side by month.
    """
    transactions = get_charges_and_reversals(raw)
    is_trip = ~col("is_reversal")
    reversals = get_charges_and_reversals(raw.filter("total_amount < 0"))
    match_key = when(col("may_match"), struct(*REVERSAL_KEY)).alias("key")
    key_totals = (
        with_bloom_match_flag(transactions, reversals, REVERSAL_KEY)
        .groupBy(
            month_index_from_timestamp("pickup_datetime").alias("month"), match_key
        )
        .agg(
            count_if(is_trip).alias("trips"),
            count_if("is_reversal").alias("reversals"),
            F.sum(when(is_trip, col("total_amount"))).alias("revenue"),
        )
        .filter("trips > 0")
    )
    trip_count = col("trips")
    reversed_count = least("trips", "reversals")
    monthly_totals = key_totals.groupBy("month").agg(
        F.sum(trip_count).alias("trip_count"),
        F.sum(reversed_count).alias("reversed_trips"),
        F.sum("revenue").alias("gross_revenue_usd"),
        F.sum(
            coalesce(col("key.total_amount") * (trip_count - reversed_count), "revenue")
        ).alias("net_revenue_usd"),
    )
    return with_year_month(monthly_totals)


def reconcile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each breakdown report's trip count and revenue, and its shortfall against the overall totals.

    The groups match those of the published reports. Revenue is summed in integer cents, so the result does not
    depend on row order.
    """
    sum_cols = ("trips", "revenue_cents")
    report_set = ReportSet.over([OVERALL, *BREAKDOWNS], trips, zones, sum_cols)
    # Add one empty group per report so that reports with no trips still appear in the result.
    empty_groups = create_literal_df(
        trips.sparkSession,
        [(report.name, 0, 0) for report in report_set.reports],
        "report string, trips bigint, revenue_cents bigint",
    )
    totals = (
        report_set.groups.select("report", *sum_cols)
        .union(empty_groups)
        .groupBy("report")
        .agg(
            count_if(col("trips") > 0).alias("group_count"),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    )
    is_overall = col("report") == OVERALL.name

    def compute_shortfall(name: str) -> Column:
        return F.max(when(is_overall, col(name))).over(Window.partitionBy()) - col(name)

    return totals.select(
        "report",
        "group_count",
        col("trips").alias("trip_count"),
        _cents_to_dollars(col("revenue_cents")).alias("revenue_usd"),
        compute_shortfall("trips").alias("missing_trips"),
        _cents_to_dollars(compute_shortfall("revenue_cents")).alias(
            "missing_revenue_usd"
        ),
    ).filter(~is_overall)


def _cents_to_dollars(cents: Column) -> Column:
    return (cents.cast("decimal(20, 0)") / 100).cast("decimal(18, 2)")
