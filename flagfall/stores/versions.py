"""Versioned Parquet tables with atomic commits."""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flagfall.operators.frames import create_literal_df
from flagfall.sources import filesystem
from flagfall.sources.sinks import replace_table

_SCHEMA_FILE = "_schema.json"
_NOTES_FILE = "_notes.json"
_FOLDER_COLUMNS = ("of_month", "part")


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored in consecutively numbered Parquet folders: ``version=1``, ``version=2``, etc.

    A version is either a full snapshot of a small table (use ``read``) or an increment to a large one (use
    ``read_all``). Each version has its own folder, so it can be derived from earlier ones, and is committed only
    when its schema file is written after the data. A failed write is therefore safe to retry by publishing the
    same version again. Old versions are retained until the table's owner expires their data files.
    """

    spark: SparkSession
    path: str

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none. Uses binary search to avoid a folder listing."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(
                self.spark, f"{self.folder(version)}/{_SCHEMA_FILE}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Callable[[], dict] | None = None,
    ) -> None:
        """Write and commit the given version (default: next).

        ``notes`` supplies the version's metadata. It runs after the data is written and may raise to abort the commit.
        """
        folder = self.folder(version or self.latest_version() + 1)
        replace_table(rows, folder, partition_by)
        if notes:
            filesystem.write_text(
                self.spark, f"{folder}/{_NOTES_FILE}", json.dumps(notes())
            )
        filesystem.write_text_atomic(
            self.spark, f"{folder}/{_SCHEMA_FILE}", rows.schema.json()
        )

    def notes(self, version: int) -> dict:
        """Return a version's metadata, or an empty dict for version 0."""
        return (
            json.loads(
                filesystem.read_text(
                    self.spark, f"{self.folder(version)}/{_NOTES_FILE}"
                )
            )
            if version
            else {}
        )

    def schema(self, version: int) -> StructType:
        """Return a version's schema, which is available even if the version has no rows."""
        schema_file = f"{self.folder(version)}/{_SCHEMA_FILE}"
        if not filesystem.exists(self.spark, schema_file):
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        return StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, schema_file))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest)."""
        version = version or self.latest_version()
        return self.spark.read.schema(self.schema(version)).parquet(
            self.folder(version)
        )

    def read_all(
        self, max_version: int | None = None, partition_glob: str | None = None
    ) -> DataFrame:
        """Read all versions through ``max_version`` (default: latest), using its schema plus a ``version`` column.

        ``partition_glob`` is relative to each version folder and restricts file listing to the matching partitions.
        """
        max_version = max_version or self.latest_version()
        schema = self.schema(max_version).add("version", "long")
        path = self.path
        if partition_glob:
            if not filesystem.has_glob_match(
                self.spark, path, f"version=*/{partition_glob}"
            ):
                return create_literal_df(self.spark, [], schema.toDDL())
            path = f"{filesystem.literal_glob(path)}/version=*/{partition_glob}"
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(path)
            .filter(f"version <= {max_version}")
        )

    def with_stored_columns(
        self, rows: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Add missing columns from the given version (default: latest) as nulls, so a schema change hides none."""
        version = self.latest_version() if version is None else version
        input_types = {field.name.lower(): field.dataType for field in rows.schema}
        stored_schema = self.schema(version) if version else []
        for field in stored_schema:
            if input_types.get(field.name.lower(), field.dataType) != field.dataType:
                raise TypeError(
                    f"{field.name} is stored with another type; conform the layouts before loading"
                )
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in stored_schema
            if field.name.lower() not in input_types
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class MonthlyTable:
    """A versioned table partitioned by ``month`` index, where each version writes only the changed months.

    Each version's metadata includes a manifest mapping months to the versions that hold their rows. Readers open
    only current files, however long the history is. Unreferenced files are left for the table's owner to expire.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, path)

    def folders(self, version: int | None = None) -> dict[int, list[str]]:
        """Return each month's partition folders as of the given version (default: latest)."""
        manifest = self._places(
            self.versions.latest_version() if version is None else version
        )
        return {
            month: [
                f"{self.versions.folder(v)}/of_month={month}" for v in manifest[month]
            ]
            for month in manifest
        }

    def read(
        self, months: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of the given version (default: latest), optionally limited to ``months``."""
        version, spark = version or self.versions.latest_version(), self.versions.spark
        schema = StructType(
            [
                field
                for field in self.versions.schema(version)
                if field.name not in _FOLDER_COLUMNS
            ]
        )
        selected_paths = (
            paths
            for month, paths in self.folders(version).items()
            if months is None or month in months
        )
        folders = [
            filesystem.literal_glob(path) for paths in selected_paths for path in paths
        ]
        if not folders:
            return create_literal_df(spark, [], schema.toDDL())
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def change(
        self,
        rows: DataFrame,
        replaced: Collection[int],
        version: int | None = None,
        notes: Callable[[], dict] = dict,
    ) -> None:
        """Drop the ``replaced`` months and append ``rows``, subpartitioned by ``part`` if that column exists."""
        version = version or self.versions.latest_version() + 1

        def build_metadata() -> dict:
            manifest = {
                month: versions
                for month, versions in self._places(version - 1).items()
                if month not in replaced
            }
            for folder in filesystem.find(
                self.versions.spark, self.versions.folder(version), "of_month=*"
            ):
                manifest.setdefault(int(folder.rpartition("=")[2]), []).append(version)
            return notes() | {"places": manifest}

        output_df = rows.withColumn("of_month", col("month"))
        self.versions.publish(
            output_df,
            version,
            [name for name in _FOLDER_COLUMNS if name in output_df.columns],
            build_metadata,
        )

    def _places(self, version: int) -> dict[int, list[int]]:
        return {
            int(month): versions
            for month, versions in self.versions.notes(version)
            .get("places", {})
            .items()
        }


def collect_months(rows: DataFrame) -> set[int]:
    """Collect the distinct ``month`` values to the driver. The result size is bounded by the date range."""
    return {row.month for row in rows.select("month").distinct().collect()}
