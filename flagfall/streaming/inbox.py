"""Streaming source for trip files in any of the published schemas."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from flagfall.functions.columns import has_column, quoted
from flagfall.operators.cleaning import TIME_COLUMN_NAMES, normalize_times
from flagfall.sources import filesystem
from flagfall.sources.layouts import RAW_COLUMNS, widest_type
from flagfall.sources.raw import (
    PARQUET_FILES,
    resolve_scan_path,
    scan_layouts,
    with_source_file,
)

MAX_BATCH_BYTES = 256 * 1024**3
# By default Spark ignores files over a week older than the newest one, which could skip copied files.
_ANY_FILE_AGE = "36500d"

# Without these columns every record of a file would be rejected.
_REQUIRED_COLUMNS = (
    *TIME_COLUMN_NAMES.values(),
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
# Type widening supported by Spark's Parquet reader: target type -> source types.
_READABLE_AS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


def read_trip_stream(
    spark: SparkSession,
    path: str,
    *,
    layout: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream raw records from existing and newly arriving Parquet files at ``path``, oldest file first.

    The schema is ``RAW_COLUMNS`` plus the columns and types in ``layout``, inferred by default from the files present
    at startup. Timestamp columns may use either naming convention. An incompatible file raises an error at startup
    or on arrival. A backlog is split into batches by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    """
    columns = _resolve_stream_columns(spark, path, layout)
    normalized_time_columns = {
        new: columns[old] for old, new in TIME_COLUMN_NAMES.items()
    }
    schema = ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in (columns | normalized_time_columns).items()
    )
    reader = spark.readStream.schema(schema).options(
        pathGlobFilter=PARQUET_FILES, maxFileAge=_ANY_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, slash, name = filesystem.literal_glob(path).rpartition("/")
        records = reader.parquet(f"{folder}{slash}{{{name}}}")
    else:
        records = reader.parquet(resolve_scan_path(spark, path))
    time_exprs = {old: coalesce(old, new) for old, new in TIME_COLUMN_NAMES.items()}
    return (
        with_source_file(records).withColumns(time_exprs).drop(*normalized_time_columns)
    )


def _resolve_stream_columns(
    spark: SparkSession, path: str, layout: Mapping[str, str] | None
) -> dict[str, str]:
    raw_time_names = {new: old for old, new in TIME_COLUMN_NAMES.items()}
    source_types = defaultdict(set)
    for scan in scan_layouts(spark, path):
        if missing_columns := [
            name
            for name in _REQUIRED_COLUMNS
            if not has_column(normalize_times(scan), name)
        ]:
            raise ValueError(f"some files in {path} lack {', '.join(missing_columns)}")
        for name, data_type in scan.dtypes:
            source_types[raw_time_names.get(name.lower(), name.lower())].add(data_type)
    source_types.pop("source_file", None)
    columns = RAW_COLUMNS | dict(
        layout or {name: widest_type(types) for name, types in source_types.items()}
    )
    for name, target_type in columns.items():
        if (
            incompatible_types := source_types[name]
            - {target_type}
            - _READABLE_AS.get(target_type, set())
        ):
            raise ValueError(
                f"{name} is {min(incompatible_types)} in some files of {path}, not {target_type}; stream those apart"
            )
    return columns
