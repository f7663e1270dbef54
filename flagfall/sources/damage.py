"""Detect deliveries that contain files corrupted by a failed download."""

from collections.abc import Container
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from flagfall.functions.columns import quoted
from flagfall.operators.frames import create_literal_df, union_by_name
from flagfall.sources import filesystem
from flagfall.sources.footers import Footer, group_files_by_layout, read_footers
from flagfall.sources.layouts import RAW_SCHEMA, conform
from flagfall.sources.raw import map_files_to_deliveries, with_source_file


class IntegrityCheckResult(NamedTuple):
    """Conformed records from intact deliveries, plus ``source_file``, ``file`` and ``reason`` per corrupt file."""

    records: DataFrame
    damaged_files: DataFrame


def check_delivery_integrity(
    spark: SparkSession, folder: str, skipped: Container[str] = ()
) -> IntegrityCheckResult:
    """Decode all deliveries not in ``skipped``. A delivery with any truncated or corrupt file is excluded entirely."""
    delivery_by_file = map_files_to_deliveries(spark, folder)
    footers = read_footers(
        spark, (file for file, name in delivery_by_file.items() if name not in skipped)
    )
    errors = {footer.path: footer.error for footer in footers if footer.error}
    decoded_counts = _count_decodable_rows(
        spark, [footer for footer in footers if not footer.error]
    )
    for footer in footers:
        if (
            row_count := decoded_counts.get(
                filesystem.qualify_path(spark, footer.path), 0
            )
        ) < footer.rows:
            errors[footer.path] = (
                f"only {row_count:,} of its {footer.rows:,} rows can be decoded"
            )

    corrupt = {delivery_by_file[file] for file in errors}
    file_groups = group_files_by_layout(
        footer for footer in footers if delivery_by_file[footer.path] not in corrupt
    )
    dfs = [with_source_file(spark.read.parquet(*files)) for files in file_groups]
    records = union_by_name(
        map(conform, dfs or [create_literal_df(spark, [], RAW_SCHEMA)])
    )
    rows = [(delivery_by_file[file], file, reason) for file, reason in errors.items()]
    return IntegrityCheckResult(
        records,
        create_literal_df(
            spark, rows, "source_file string, file string, reason string"
        ),
    )


def _count_decodable_rows(spark: SparkSession, footers: list[Footer]) -> dict[str, int]:
    """Count the rows read from each file before any decoding error. The checksum forces Spark to decode all columns."""
    decoded_counts = {}
    for files in group_files_by_layout(footers):
        df = spark.read.option("ignoreCorruptFiles", True).parquet(*files)
        checksum = bit_xor(xxhash64(*map(quoted, df.columns)))
        totals = df.groupBy("_metadata.file_path").agg(F.count("*"), checksum)
        decoded_counts |= {
            filesystem.qualify_path(spark, unquote(uri)): count
            for uri, count, _ in totals.collect()
        }
    return decoded_counts
