"""Schema unification across historical file layouts, which rename, add, drop and retype columns."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flagfall.functions.columns import has_column, quoted
from flagfall.functions.numbers import whole_or_null
from flagfall.operators.cleaning import TIME_COLUMN_NAMES, normalize_times
from flagfall.operators.frames import union_by_name
from flagfall.sources.sinks import write_table

# Columns and types of the main raw layout.
RAW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "source_file": "string",
}
RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_COLUMNS.items())

# Newer files add surcharges; older ones have coordinates in place of zone ids.
SURCHARGE_COLUMNS = ("congestion_surcharge", "airport_fee")
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Streaming read schema for each published layout.
LAYOUTS = {
    "legacy": RAW_COLUMNS | dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "main": RAW_COLUMNS,
    "recent": RAW_COLUMNS
    | dict.fromkeys(("passenger_count", "ratecodeid", *SURCHARGE_COLUMNS), "double"),
}

UNIFIED_COLUMNS = {
    **{
        TIME_COLUMN_NAMES.get(name, name): data_type
        for name, data_type in RAW_COLUMNS.items()
    },
    **dict.fromkeys(SURCHARGE_COLUMNS + COORDINATE_COLUMNS, "double"),
}
# Types wide enough for every layout. Valid trips in newer files can have fractional passenger counts.
WIDEST_COLUMNS = UNIFIED_COLUMNS | {"passenger_count": "double", "ratecodeid": "double"}

INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FRACTIONAL_TYPES = ("double", "float", "decimal")


def widest_type(types: set[str]) -> str:
    """Return the common type, widening to bigint, double or string (in that order) if the types differ."""
    types = types - {"void"} or types
    if len(types) == 1:
        return next(iter(types))
    if types <= INTEGER_TYPES:
        return "bigint"
    return (
        "double"
        if all(dtype.startswith(_FRACTIONAL_TYPES) for dtype in types - INTEGER_TYPES)
        else "string"
    )


def union_layouts(layouts: Sequence[DataFrame]) -> DataFrame:
    """Union the layouts after normalizing timestamp column names and widening each column to a common type."""
    renamed_dfs = [normalize_times(layout) for layout in layouts]
    types_by_column = defaultdict(set)
    for name, data_type in (
        column for layout in renamed_dfs for column in layout.dtypes
    ):
        types_by_column[name.lower()].add(data_type)
    target_types = {name: widest_type(types) for name, types in types_by_column.items()}
    return union_by_name(conform(layout, target_types) for layout in renamed_dfs)


def conform(
    layout: DataFrame, columns: Mapping[str, str] = WIDEST_COLUMNS
) -> DataFrame:
    """Normalize timestamp column names and cast to the types in ``columns``. Unlisted columns pass through.

    The default types preserve every valid trip. In integer casts, non-integer values become null instead of
    failing the job.
    """
    renamed_df = normalize_times(layout)
    casts = {}
    for name, data_type in renamed_df.dtypes:
        target_type = columns.get(name.lower(), data_type)
        if target_type == "bigint" and data_type.startswith(_FRACTIONAL_TYPES):
            casts[name] = whole_or_null(quoted(name))
        elif target_type != data_type:
            casts[name] = col(quoted(name)).try_cast(target_type)
    return renamed_df.withColumns(casts) if casts else renamed_df


def unify_layouts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all layouts under the ``UNIFIED_COLUMNS`` schema, adding each layout's name as a ``layout`` column."""
    unified = {
        name: _cast_to_unified_schema(conform(layout, UNIFIED_COLUMNS))
        for name, layout in layouts.items()
    }
    return union_by_name(
        layout.withColumn("layout", lit(name)) for name, layout in unified.items()
    )


def write_unified(layouts: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write all layouts as one table and validate its row count against the total input row count."""
    raw_row_count = union_by_name(
        layout.select() for layout in layouts.values()
    ).count()
    return write_table(unify_layouts(layouts), path, expected_rows=raw_row_count).frame


def _cast_to_unified_schema(layout: DataFrame) -> DataFrame:
    columns = [
        name if has_column(layout, name) else lit(None).cast(dtype)
        for name, dtype in UNIFIED_COLUMNS.items()
    ]
    return layout.select(*columns).toDF(*UNIFIED_COLUMNS)
