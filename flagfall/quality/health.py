"""File-level health checks to review before a delivery's metrics are published.

Row-level validation rules cannot detect a file that is truncated, contains the wrong month, is affected by a
vendor-wide meter fault, or was never delivered.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    every,
    explode,
    isnotnull,
    last_day,
    median,
    sequence,
    size,
    some,
    when,
    xxhash64,
)

from flagfall.functions.clock import (
    month_index_from_filename,
    month_index_from_timestamp,
)
from flagfall.functions.columns import quoted
from flagfall.functions.numbers import percentage
from flagfall.operators.cleaning import with_duration
from flagfall.operators.features import is_kept, pickup_date, year_month
from flagfall.operators.frames import create_literal_df
from flagfall.sources import filesystem
from flagfall.sources.footers import read_footers
from flagfall.sources.raw import map_files_to_deliveries, read_raw_trips
from flagfall.workspace import materialize

# Tolerances against the median file: row count ratio in either direction, and pass rate drop in percentage points.
MAX_VOLUME_FACTOR = 2
MAX_KEPT_SHORTFALL_PCT = 5
MIN_IN_MONTH_PCT = 95
# A vendor with at least this share of all records is expected in every file.
MAIN_VENDOR_PCT = 10
# Flag a vendor's amounts as cents if it has at least this many records and most totals reach LOWEST_TOTAL_CENTS.
MIN_VENDOR_RECORDS = 10
LOWEST_TOTAL_CENTS = 250


def check_folder_health(spark: SparkSession, path: str) -> DataFrame:
    """Run ``check_delivery_health`` on a raw folder, counting empty files as deliveries too."""
    deliveries = (
        {} if filesystem.is_file(spark, path) else map_files_to_deliveries(spark, path)
    )
    non_empty = {
        deliveries[footer.path]
        for footer in read_footers(spark, deliveries)
        if footer.rows
    }
    empty_deliveries = create_literal_df(
        spark, zip(set(deliveries.values()) - non_empty), "source_file string"
    )
    return check_delivery_health(
        read_raw_trips(spark, path, name_files=True), empty_deliveries
    )


def check_delivery_health(
    raw: DataFrame, arrivals: DataFrame | None = None
) -> DataFrame:
    """Return each file's month, row count, pass rate, coverage of its month by valid trips, and ``alerts``.

    ``arrivals`` has one ``source_file`` row per file arrival, which identifies empty and resent files. A month with
    no file between the first and last months gets a row with a null file name. Alerts are comma-separated:

    - ``missing_month``, ``empty``, ``resent``: the file never arrived, has no records, or arrived more than once.
    - ``undated``, ``misdated``, ``missing_days``: its name has no month, or trips fall outside or do not cover it.
    - ``volume``, ``rejects``: its size is far from, or its reject rate far above, the median of non-empty files.
    - ``doubled``: every record in it is duplicated.
    - ``vendor_missing``, ``vendor_in_cents``: a main vendor has no records, or a vendor reports totals in cents.
    """
    daily_stats = materialize(_cells(raw))
    file_metrics = materialize(
        _compute_file_metrics(daily_stats).join(
            _check_vendors(daily_stats), "source_file"
        )
    )
    arrival_counts = (
        (file_metrics if arrivals is None else arrivals)
        .groupBy("source_file")
        .agg(count("*").alias("arrivals"))
    )
    deliveries = file_metrics.join(arrival_counts, "source_file", "full").withColumn(
        "month", month_index_from_filename("source_file")
    )
    calendar = deliveries.select(
        explode(sequence(F.min("month"), F.max("month"))).alias("month")
    )

    row_count = col("raw_rows")
    median_rows = file_metrics.select(median("raw_rows")).scalar()
    is_delivered = isnotnull("source_file")
    has_month = isnotnull("month")
    alert_conditions = {
        "missing_month": ~is_delivered,
        "empty": is_delivered & row_count.isNull(),
        "resent": col("arrivals") > 1,
        "undated": ~has_month,
        "volume": ~row_count.between(
            median_rows / MAX_VOLUME_FACTOR, median_rows * MAX_VOLUME_FACTOR
        ),
        "rejects": col("kept_pct")
        < file_metrics.select(median("kept_pct")).scalar() - MAX_KEPT_SHORTFALL_PCT,
        "misdated": has_month & (col("in_month_pct") < MIN_IN_MONTH_PCT),
        "missing_days": has_month
        & ~col("days_covered").eqNullSafe(col("days_in_month")),
        **{
            name: col(name) for name in ("doubled", "vendor_missing", "vendor_in_cents")
        },
    }
    alerts = concat_ws(
        ",", *(when(condition, name) for name, condition in alert_conditions.items())
    ).alias("alerts")
    metric_cols = ("raw_rows", "kept_pct", "in_month_pct", "days_covered")
    health_df = deliveries.join(calendar, "month", "full").select(
        "source_file", year_month(), *metric_cols, alerts
    )
    return health_df.fillna(0, ["raw_rows", "days_covered"])


def _cells(raw: DataFrame) -> DataFrame:
    """Aggregate by file, vendor and pickup date in a single scan.

    The hashes of duplicate pairs cancel out under XOR, so doubled files are detected without shuffling records.
    """
    return (
        with_duration(
            raw.withColumn("record_hash", xxhash64(*map(quoted, raw.columns)))
        )
        .groupBy("source_file", "vendorid", pickup_date())
        .agg(
            count("*").alias("records"),
            count_if(is_kept()).alias("trips"),
            count_if(col("total_amount") >= LOWEST_TOTAL_CENTS).alias("dear_records"),
            bit_xor("record_hash").alias("unpaired"),
        )
    )


def _compute_file_metrics(daily_stats: DataFrame) -> DataFrame:
    covers_day = (
        month_index_from_timestamp("pickup_date")
        == month_index_from_filename("source_file")
    ) & (col("trips") > 0)
    return daily_stats.groupBy("source_file").agg(
        F.sum("records").alias("raw_rows"),
        percentage(F.sum("trips"), F.sum("records")).alias("kept_pct"),
        percentage(
            F.sum(when(covers_day, col("trips")).otherwise(0)), F.sum("trips")
        ).alias("in_month_pct"),
        count_distinct(when(covers_day, col("pickup_date"))).alias("days_covered"),
        F.max(when(covers_day, dayofmonth(last_day("pickup_date")))).alias(
            "days_in_month"
        ),
        every(col("unpaired") == 0).alias("doubled"),
    )


def _check_vendors(daily_stats: DataFrame) -> DataFrame:
    row_count = F.sum("records")
    high_total_count = F.sum("dear_records")
    is_in_cents = (
        (row_count >= MIN_VENDOR_RECORDS) & (2 * high_total_count > row_count)
    ).alias("in_cents")
    vendor_stats = daily_stats.groupBy("source_file", "vendorid").agg(
        row_count.alias("records"), is_in_cents
    )
    global_window = Window.partitionBy()
    is_main = 100 * row_count.over(
        Window.partitionBy("vendorid")
    ) >= MAIN_VENDOR_PCT * row_count.over(global_window)
    return (
        vendor_stats.withColumn("main_vendor", when(is_main, col("vendorid")))
        .withColumn(
            "main_vendors", size(collect_set("main_vendor").over(global_window))
        )
        .groupBy("source_file")
        .agg(
            (count("main_vendor") < F.max("main_vendors")).alias("vendor_missing"),
            some("in_cents").alias("vendor_in_cents"),
        )
    )
