"""Read a directory of monthly trip files as one DataFrame."""

from typing import NamedTuple
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    replace,
    substring_index,
    try_url_decode,
    unix_millis,
    when,
)

from flagfall.functions.columns import has_column
from flagfall.operators.cleaning import TIME_COLUMN_NAMES
from flagfall.operators.frames import create_literal_df
from flagfall.sources import filesystem
from flagfall.sources.footers import group_files_by_layout, read_footers
from flagfall.sources.layouts import union_layouts

PARQUET_FILES = "*.parquet"
_PARTITION_PREFIX = "source_file="
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderSize(NamedTuple):
    """Parquet file count, total size and latest modification time (epoch milliseconds) for a path."""

    file_count: int
    total_bytes: int
    last_modified: int


def read_raw_trips(
    spark: SparkSession, *paths: str, name_files: bool = False
) -> DataFrame:
    """Read the ``.parquet`` files under one or more paths into one DataFrame, ignoring other files.

    Schemas that only add or drop columns are merged. If types or timestamp column names conflict, each layout
    is scanned separately and widened to common types. Values are preserved, so a record's validity does not depend
    on the other files in the directory. With ``name_files``, a missing ``source_file`` is set to the delivery name.
    """
    merged_df = _read_if_uniform(
        spark, [resolve_scan_path(spark, path) for path in paths]
    )
    layouts = (
        [merged_df]
        if merged_df is not None
        else [df for path in paths for df in scan_layouts(spark, path)]
    )
    tagged_dfs = [with_source_file(df) if name_files else df for df in layouts]
    return union_layouts(tagged_dfs) if merged_df is None else tagged_dfs[0]


def scan_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema under ``path``, regardless of file order."""
    options = (
        {"basePath": path} if filesystem.has_glob_match(spark, path, "*=*") else {}
    )
    file_groups = group_files_by_layout(read_footers(spark, data_files(spark, path)))
    return [spark.read.options(**options).parquet(*files) for files in file_groups]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that ``read_raw_trips`` reads."""
    return sorted(
        map(
            unquote,
            create_parquet_reader(spark)
            .format("binaryFile")
            .load(resolve_scan_path(spark, path))
            .inputFiles(),
        )
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Fill missing ``source_file`` values in a file scan with the delivery name derived from the file path."""
    name = delivery_name(col("_metadata.file_path"))
    return df.withColumn(
        "source_file",
        coalesce("source_file", name) if has_column(df, "source_file") else name,
    )


def map_files_to_deliveries(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each path returned by ``data_files`` to its delivery name."""
    files_df = create_literal_df(
        spark,
        [(file, quote(file)) for file in data_files(spark, path)],
        "file string, uri string",
    )
    return dict(files_df.select("file", delivery_name(col("uri"))).collect())


def delivery_name(file_uri: Column) -> Column:
    """Derive the delivery name from a ``<name>.parquet`` or ``source_file=<name>`` parent, or else the file name."""
    file_name = _percent_decode(substring_index(file_uri, "/", -1))
    folder_name = _percent_decode(
        substring_index(substring_index(file_uri, "/", -2), "/", 1)
    )
    return (
        when(folder_name == _PARTITION_PREFIX + _EMPTY_PARTITION, "")
        .when(
            folder_name.startswith(_PARTITION_PREFIX),
            _percent_decode(substring_index(folder_name, "=", -1)),
        )
        .when(
            file_name.startswith("part-") & folder_name.endswith(".parquet"),
            folder_name,
        )
        .otherwise(file_name)
    )


def folder_size(spark: SparkSession, path: str) -> FolderSize:
    """Return size statistics for the files that ``read_raw_trips`` reads, using file metadata only."""
    files_df = (
        create_parquet_reader(spark)
        .format("binaryFile")
        .load(resolve_scan_path(spark, path))
    )
    stats = files_df.select(
        count("*"), F.sum("length"), unix_millis(F.max("modificationTime"))
    ).first()
    return FolderSize(*(value or 0 for value in stats))


def create_parquet_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader that ignores non-Parquet files such as notes and checksums."""
    return spark.read.option("pathGlobFilter", PARQUET_FILES)


def resolve_scan_path(spark: SparkSession, path: str) -> str:
    """Return the path or glob to scan. Spark needs a glob to find part files in monthly ``*.parquet`` directories."""
    is_partitioned = filesystem.has_glob_match(spark, path, "*=*")
    if not is_partitioned and filesystem.has_glob_match(
        spark, path, f"{PARQUET_FILES}/{PARQUET_FILES}"
    ):
        return f"{filesystem.literal_glob(path)}/{PARQUET_FILES}"
    return path


def _read_if_uniform(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read the files in one scan, or return None if their schemas conflict. Executors read the footers in parallel."""
    try:
        df = create_parquet_reader(spark).option("mergeSchema", True).parquet(*paths)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise
    has_mixed_names = any(
        has_column(df, old) and has_column(df, new)
        for old, new in TIME_COLUMN_NAMES.items()
    )
    return None if has_mixed_names and len(df.inputFiles()) > 1 else df


def _percent_decode(name: Column) -> Column:
    """Percent-decode a URI segment or partition value, treating ``+`` as a literal rather than a space."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
