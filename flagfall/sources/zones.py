"""The zone lookup table, which maps location ids to borough, zone name and service zone."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    replace,
    struct,
    substring,
    when,
)

from flagfall.sources import filesystem
from flagfall.sources.csv_files import read_csv_file
from flagfall.sources.sinks import write_table

ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone")

# A valid line has an id of 1 to 18 digits and three more fields, each unquoted or correctly quoted.
_ID_FIELD = '([0-9]{1,18}|"[0-9]{1,18}")'
_TEXT_FIELD = '("(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE = rf"\A{_ID_FIELD},{_TEXT_FIELD},{_TEXT_FIELD},{_TEXT_FIELD}\z"


class ParsedLookup(NamedTuple):
    """Parsed zones and invalid lines from a lookup file."""

    zones: DataFrame
    invalid_lines: DataFrame


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a Parquet table or a well-formed ``.csv`` file with a header.

    Columns are matched by name. ``Zone`` is renamed to ``zone_name``, and ``N/A`` is kept as a literal string.
    """
    lookup_df = (
        read_csv_file(spark, path)
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    return lookup_df.withColumnRenamed("Zone", "zone_name").selectExpr(
        "CAST(locationid AS BIGINT) AS locationid", *ZONE_ATTRIBUTES
    )


def read_zones_if_present(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the zone lookup, or return None if the path is unset or does not exist."""
    return read_zones(spark, path) if path and filesystem.exists(spark, path) else None


def parse_lookup_lines(lines_df: DataFrame) -> ParsedLookup:
    """Parse a possibly malformed lookup CSV from rows of ``line_no`` and ``line_text``.

    The first line is the header. An unterminated quote invalidates only its own line. Zones are deduplicated by
    id, keeping the last valid line. Empty fields become null; all other text is preserved exactly.
    """
    records_df = lines_df.filter(
        col("line_no") > lines_df.select(F.min("line_no")).scalar()
    )
    is_valid = col("line_text").rlike(_VALID_LINE).eqNullSafe(True)
    attributes = [
        _field_text(position).alias(name)
        for position, name in enumerate(ZONE_ATTRIBUTES, 2)
    ]
    zones_df = (
        records_df.filter(is_valid)
        .groupBy(_field_text(1).try_cast("bigint").alias("locationid"))
        .agg(max_by(struct(*attributes, "line_no"), "line_no").alias("last_line"))
        .select("locationid", "last_line.*")
    )
    return ParsedLookup(zones_df, records_df.filter(~is_valid))


def load_lookup(
    lines_df: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the parsed lookup table, quarantine invalid lines and return the stored lookup."""
    parsed = parse_lookup_lines(lines_df)
    write_table(parsed.invalid_lines, quarantine_path)
    return write_table(parsed.zones, table_path).frame


def _field_text(position: int) -> Column:
    field = regexp_extract("line_text", _VALID_LINE, position)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
