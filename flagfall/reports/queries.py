"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.reports import charts, dashboard, revenue_change, shares, standard
from flagfall.sources.tables import LAYOUT_TABLES, Tables, resolve_output_folder


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals and averages for all valid trips."""
    return standard.OVERALL.over(Tables(spark, data_dir).kept())


def hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare, distance and duration by hour of day."""
    return standard.HOURLY.over(Tables(spark, data_dir).kept())


def daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and distance by weekday, starting with Sunday."""
    return standard.DAILY.over(Tables(spark, data_dir).kept())


def monthly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and distance by pickup month."""
    return standard.MONTHLY.over(Tables(spark, data_dir).kept())


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report keyed by numeric year and month, without the ``year_month`` label."""
    return monthly_analysis(spark, data_dir).drop("year_month")


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and tips by payment method, sorted by descending trip count."""
    return standard.PAYMENT.over(Tables(spark, data_dir).kept())


def passenger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and distance by passenger count."""
    return standard.PASSENGER.over(Tables(spark, data_dir).kept())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by pickup count, as used in the export."""
    tables = Tables(spark, data_dir)
    return standard.TOP_ZONES.over(tables.kept(), tables.zones())


def top_pickup_zones_15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 zones by pickup count, as shown in the analysis stage."""
    tables = Tables(spark, data_dir)
    return standard.TOP_ZONES.top(standard.ANALYSIS_TOP_ZONES).over(
        tables.kept(), tables.zones()
    )


def borough_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and distance by pickup borough, sorted by descending trip count."""
    tables = Tables(spark, data_dir)
    return standard.BOROUGH.over(tables.kept(), tables.zones())


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the five standard charts."""
    tables = Tables(spark, data_dir)
    return charts.build_chart_points(
        charts.build_chart_reports(tables.kept(), tables.zones())
    )


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of trips and revenue."""
    return shares.payment_shares(Tables(spark, data_dir).kept())


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup borough's share of trips and revenue."""
    tables = Tables(spark, data_dir)
    return shares.borough_shares(tables.kept(), tables.zones())


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, weekday and month with the highest and lowest trip count and revenue."""
    return shares.find_extreme_periods(Tables(spark, data_dir).kept())


def monthly_growth_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth across all source layouts."""
    tables = Tables(spark, data_dir)
    return shares.monthly_growth(tables.kept(name) for name in LAYOUT_TABLES)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and route mix."""
    return revenue_change.decompose_revenue_change(Tables(spark, data_dir).kept())


def trip_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fact table with one row per valid trip, including pickup and dropoff zone names."""
    tables = Tables(spark, data_dir)
    path = resolve_output_folder(spark, data_dir, output, "trip-facts")
    return dashboard.publish_trip_facts(tables.kept(), tables.zones(), path)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report measures by month, borough, payment method and hour, with all subtotals."""
    tables = Tables(spark, data_dir)
    return dashboard.build_measure_cube(tables.kept(), tables.zones())


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's pickups on a dense grid of hours and weekdays."""
    tables = Tables(spark, data_dir)
    return dashboard.build_pickup_heatmap(tables.kept(), tables.zones())


def top_zones_per_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones per borough and month."""
    tables = Tables(spark, data_dir)
    return dashboard.rank_top_zones(tables.kept(), tables.zones())
