"""Build an inventory of raw deliveries and their sizes, and detect schema drift between layouts."""

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from flagfall.functions.columns import explode_rows, has_column, is_missing
from flagfall.operators.cleaning import normalize_times, get_time_column_renames
from flagfall.operators.frames import create_literal_df, union_by_name
from flagfall.sources.footers import group_files_by_layout, read_footers
from flagfall.sources.raw import data_files, delivery_name
from flagfall.workspace import materialize

_ENTRY_COLUMNS = (
    "layout string, source_file string, records bigint, column_count int, first_pickup timestamp_ntz, "
    "last_pickup timestamp_ntz, length bigint"
)

logger = logging.getLogger(__name__)


def build_inventory(
    spark: SparkSession, layout_folders: Mapping[str, str]
) -> DataFrame:
    """Return the row count, column count, pickup time range and size of each delivery, including empty ones.

    A delivery is a ``.parquet`` file, or a ``<name>.parquet`` or ``source_file=<name>`` folder of part files, and is
    profiled using its own schema. Other files are ignored. The total file count and size in bytes are logged.
    """
    entry_dfs = (
        _build_inventory_entries(spark, files).withColumn("layout", lit(name))
        for name, folder in layout_folders.items()
        for files in group_files_by_layout(
            read_footers(spark, data_files(spark, folder))
        )
    )
    entries = union_by_name([create_literal_df(spark, [], _ENTRY_COLUMNS), *entry_dfs])
    deliveries = materialize(
        entries.groupBy("layout", "source_file").agg(
            coalesce(F.sum("records"), lit(0)).alias("row_count"),
            F.max("column_count").alias("column_count"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("length").alias("size_bytes"),
            count("length").alias("file_count"),
        )
    )
    file_count, total_bytes = deliveries.select(
        F.sum("file_count"), F.sum("size_bytes")
    ).first()
    logger.info(
        "raw folder holds %d data files with %d bytes",
        file_count or 0,
        total_bytes or 0,
    )
    return deliveries.drop("file_count")


def detect_schema_drift(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return, per layout, the raw name, type and missing value count of every column found in any layout.

    Schemas come from the file footers, and each layout is scanned once for all of its columns.
    """
    types_by_column = defaultdict(set)
    for df in layouts.values():
        for column, (_, data_type) in _columns_by_unified_name(df).items():
            types_by_column[column].add(data_type)
    type_conflicts = {
        column: len(types) > 1 for column, types in types_by_column.items()
    }
    return union_by_name(
        _describe_columns(name, df, type_conflicts) for name, df in layouts.items()
    )


def _build_inventory_entries(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return one ``length`` row per file and one row of record statistics per delivery. Files must share a schema."""
    delivery = delivery_name(col("_metadata.file_path")).alias("source_file")
    df = normalize_times(spark.read.parquet(*files))
    pickup = (
        col("pickup_datetime")
        if has_column(df, "pickup_datetime")
        else lit(None).cast("timestamp_ntz")
    )
    stats = df.groupBy(delivery).agg(
        count("*").alias("records"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )
    file_sizes = spark.read.load(files, "binaryFile").select(delivery, "length")
    return union_by_name([file_sizes, stats]).withColumn(
        "column_count", lit(len(df.drop("source_file").columns))
    )


def _columns_by_unified_name(df: DataFrame) -> dict[str, tuple[str, str]]:
    renames = get_time_column_renames(df)
    return {
        renames.get(name.lower(), name.lower()): (name, data_type)
        for name, data_type in df.dtypes
    }


def _describe_columns(
    layout: str, df: DataFrame, type_conflicts: Mapping[str, bool]
) -> DataFrame:
    layout_columns = _columns_by_unified_name(df)
    row_count = count("*")
    rows = []
    for column, has_conflict in type_conflicts.items():
        source_column, data_type = layout_columns.get(column, (None, None))
        missing_count = (
            count_if(is_missing(source_column, data_type))
            if source_column
            else row_count
        )
        rows.append(
            [
                *map(lit, (layout, column, source_column, data_type, has_conflict)),
                row_count,
                missing_count,
            ]
        )
    fields = (
        "layout",
        "column_name",
        "source_column",
        "data_type",
        "type_conflict",
        "row_count",
        "missing_count",
    )
    return df.select(explode_rows(fields, *rows))
