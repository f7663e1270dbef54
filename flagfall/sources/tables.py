"""Standard tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.features import kept_trips
from flagfall.sources import filesystem
from flagfall.sources.raw import PARQUET_FILES, read_raw_trips
from flagfall.sources.sinks import require_no_path_overlap
from flagfall.sources.zones import read_zones
from flagfall.workspace import new_work_folder

LAYOUT_TABLES = ("trips_legacy", "trips", "trips_recent")


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw(self, name: str = "trips") -> DataFrame:
        """Read the raw trip records as published."""
        return read_raw_trips(self.spark, self.path(name))

    def kept(self, name: str = "trips") -> DataFrame:
        """Return the valid trips from a raw table, with derived features."""
        return kept_trips(self.raw(name))

    def layouts(self) -> dict[str, DataFrame]:
        """Return the raw records of all years, keyed by layout name."""
        return {name: self.raw(name) for name in LAYOUT_TABLES}

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("zones"))


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output: str | None, label: str
) -> str:
    """Return ``output``, or a new work directory if it is None. Raises if it overlaps a table in ``data_dir``."""
    if output is None:
        return new_work_folder(spark, label)
    require_no_path_overlap(
        spark, output, *filesystem.find(spark, data_dir, PARQUET_FILES)
    )
    return output
