"""Builders for small test trip records and tables. All locations and trips are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.operators.cleaning import TIME_COLUMN_NAMES
from flagfall.operators.features import kept_trips
from flagfall.sources.layouts import COORDINATE_COLUMNS, RAW_COLUMNS, SURCHARGE_COLUMNS

NAN = float("nan")
INF = float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "outline": pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])),
}
_LEGACY_MISSING_COLUMNS = ("pulocationid", "dolocationid", "improvement_surcharge")

COLUMNS = {
    "trips": RAW_COLUMNS,
    "trips_reissued": RAW_COLUMNS | {"revision": "int"},
    "trips_recent": RAW_COLUMNS
    | dict.fromkeys(("passenger_count", "ratecodeid", *SURCHARGE_COLUMNS), "double"),
    "trips_legacy": {
        **{
            TIME_COLUMN_NAMES.get(name, name): dtype
            for name, dtype in RAW_COLUMNS.items()
            if name not in _LEGACY_MISSING_COLUMNS
        },
        **dict.fromkeys(("passenger_count", "ratecodeid", "payment_type"), "int"),
        **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    },
    "zones": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_lookup_lines": {"line_no": "bigint", "line_text": "string"},
    "zone_shapes": {"locationid": "bigint", "polygon_no": "int", "outline": "outline"},
}


def zone(locationid: int, borough: str, name: str, service_zone: str = "Core") -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone_name": name,
        "service_zone": service_zone,
    }


ZONES = [
    zone(1, "Harbour", "Old Quay"),
    zone(2, "Harbour", "Old Quay"),
    zone(3, "harbour ", ' Mill "Lane", East '),
    zone(4, "Île Verte", "Aérodrome", "Airport"),
    zone(5, "N/A", "N/A", "N/A"),
    zone(6, "Unknown", "", "airport"),
    zone(7, "Uplands", "Back\\slash\nHill", "Airport"),
    zone(8, "Nowhere", "No Trips"),
]


def trip(
    pickup: str | datetime = "2023-05-10 08:00:00", seconds: float = 600, **values
) -> dict:
    """Build a raw record usable with every trip schema, with `values` overriding the valid defaults."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    record = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.5,
        "total_amount": 13.0,
        "source_file": f"trips_{pickup_time:%Y-%m}.parquet",
    } | values
    return {
        new_name: record[old_name] for old_name, new_name in TIME_COLUMN_NAMES.items()
    } | record


def shape(
    locationid: int, points: Sequence[tuple[float, float] | None], polygon_no: int = 1
) -> dict:
    outline = [point and {"lon": point[0], "lat": point[1]} for point in points]
    return {"locationid": locationid, "polygon_no": polygon_no, "outline": outline}


def make_line_records(*lines: str) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]


def to_arrow_table(rows: Iterable[dict], table_name: str = "trips") -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "trips"
) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return from_arrow(spark, to_arrow_table(rows, table_name))


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping timestamps timezone-naive to match file reads."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def kept(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return kept_trips(frame(spark, rows))


def write_parquet_file(
    path: Path,
    rows: Iterable[dict],
    table_name: str = "trips",
    without: Sequence[str] = (),
) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, table_name).drop_columns(list(without)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder`. Omitted tables are empty, except `zones`, which defaults to `ZONES`."""
    for table_name in COLUMNS:
        write_parquet_file(
            folder / f"{table_name}.parquet",
            tables.get(table_name, ZONES if table_name == "zones" else []),
            table_name,
        )
    return str(folder)


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under `folder`, so tests can verify that nothing was modified."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
