"""Export reports as CSV files and read the exported files back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from flagfall.operators.frames import union_by_name
from flagfall.reports.charts import build_chart_points
from flagfall.reports.report_set import ReportSet
from flagfall.reports.standard import Report
from flagfall.sources.csv_files import read_csv_file, write_csv_files

REPORT_FOLDER = "csv"
CHART_FILE = "charts/chart_series.csv"
MANIFEST_FILE = f"{REPORT_FOLDER}/manifest.json"


def export_reports(
    spark: SparkSession, report_set: ReportSet, folder: str
) -> dict[Report, DataFrame]:
    """Write one CSV file per report and one for the chart data. Return the reports read back from their files."""
    tables = {report: report_set.table(report) for report in report_set.reports}
    tables_by_path = {get_export_path(report): df for report, df in tables.items()}
    tables_by_path[CHART_FILE] = (
        build_chart_points(report_set)
        .coalesce(1)
        .orderBy("chart", "series", "sort_order")
    )
    write_csv_files(spark, tables_by_path, folder)
    return {
        report: read_export(spark, report, df.schema, folder)
        for report, df in tables.items()
    }


def get_export_path(report: Report) -> str:
    """Return a report's path relative to the export folder."""
    return f"{REPORT_FOLDER}/{report.file_name}"


def read_export(
    spark: SparkSession, report: Report, schema: StructType, folder: str
) -> DataFrame:
    return read_csv_file(spark, f"{folder}/{get_export_path(report)}", schema)


def build_export_manifest(exports: Mapping[Report, DataFrame]) -> DataFrame:
    """Return one row per exported file with its header, row count and control totals for downstream validation."""
    return union_by_name(
        _compute_control_totals(report, df) for report, df in exports.items()
    )


def stack_common_measures(exports: Mapping[Report, DataFrame]) -> DataFrame:
    """Union the three measures common to all reports into one long-format table."""
    return union_by_name(
        _select_common_measures(report, df) for report, df in exports.items()
    )


def _compute_control_totals(report: Report, df: DataFrame) -> DataFrame:
    """Compute control totals in one task to avoid a shuffle, since each report is a single small file."""
    trips, revenue = (
        coalesce(F.sum(column), lit(0))
        for column in (report.count_column, "total_revenue_usd")
    )
    header = ",".join(df.columns)
    totals = df.coalesce(1).select(
        lit(report.file_name), lit(header), count("*"), trips, revenue
    )
    return totals.toDF(
        "file_name", "header", "data_rows", "trip_count", "total_revenue_usd"
    )


def _select_common_measures(report: Report, df: DataFrame) -> DataFrame:
    amount_columns = ("total_revenue_usd", "avg_fare_usd")
    common_measures = df.select(
        lit(report.name), report.group_key(), report.count_column, *amount_columns
    )
    return common_measures.toDF("report", "group_key", "trip_count", *amount_columns)
