"""Read and write summary tables as single CSV files that dashboard tools and spreadsheets can open directly."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, isnotnull, when
from pyspark.sql.types import StructType

from flagfall.functions.columns import quoted
from flagfall.sources import filesystem

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table to ``<folder>/<name>``, preserving row order and overwriting existing files.

    Each file is written by a single task, so use this only for bounded summaries. Doubles are formatted with two
    decimals and no scientific notation. Existing files are not modified until all tables have been staged.
    """
    with filesystem.staging_folder(spark, folder) as staging:

        def stage_csv(name: str) -> str:
            _format_numeric_columns(tables[name]).coalesce(1).write.options(
                **CSV_DIALECT
            ).csv(f"{staging}/{name}")
            return filesystem.find(spark, f"{staging}/{name}", "part-*")[0]

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(stage_csv), name)
                for name in tables
            ]
        for name, part_file in zip(tables, [future.result() for future in futures]):
            filesystem.copy_file(spark, part_file, f"{folder}/{name}")


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file, validating its header against ``schema``. Without a schema, all columns are strings."""
    # Only unquoted empty fields are null. Overriding nullValue preserves "" as an empty string.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue="\0", enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def _format_numeric_columns(df: DataFrame) -> DataFrame:
    formatted_columns = {
        name: when(isnotnull(quoted(name)), format_string("%.2f", quoted(name)))
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return df.withColumns(formatted_columns)
