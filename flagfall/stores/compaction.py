"""A trip store partitioned by pickup month, with incremental appends and online small-file compaction."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    pmod,
    regexp_extract,
    xxhash64,
)

from flagfall.operators.features import pickup_month
from flagfall.operators.frames import create_literal_df
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources import filesystem
from flagfall.sources.raw import create_parquet_reader
from flagfall.sources.sinks import RowCountMismatch
from flagfall.stores.monthly import MONTH_COLUMNS
from flagfall.stores.versions import MonthlyTable

SMALL_FILE_BYTES = 32 * 1024**2
LARGE_FILE_BYTES = 256 * 1024**2
# Compacted files are smaller than their combined inputs, so a month may need another pass using the new sizes.
MAX_PASSES = 5


class TripStore:
    """Valid trips partitioned by pickup month. Each append or compaction pass commits atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = MonthlyTable(spark, path)

    def append(self, trips: DataFrame) -> None:
        """Append trips in separate files per delivery. Late-arriving trips create small files in earlier months."""
        aligned_df = self._table.versions.with_stored_columns(trips)
        keyed_df = aligned_df.withColumns(
            {"month": pickup_month(), "part": xxhash64("source_file")}
        )
        self._table.change(keyed_df.hint("rebalance", "month", "part"), replaced=())

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def file_sizes(self) -> DataFrame:
        """Return ``files``, ``bytes`` and ``is_compact`` (at most one small file, none oversized) per ``month``."""
        folders = list(map(filesystem.literal_glob, self.folders_in_use()))
        files_df = create_literal_df(self._spark, [], "path string, length bigint")
        if folders:
            files_df = (
                create_parquet_reader(self._spark)
                .option("recursiveFileLookup", True)
                .load(folders, "binaryFile")
            )
        length = col("length")
        month = regexp_extract("path", r".*/of_month=(-?\d+)/", 1).cast("int")
        is_compact = (count_if(length < SMALL_FILE_BYTES) <= 1) & (
            F.max(length) <= LARGE_FILE_BYTES
        )
        return files_df.groupBy(month.alias("month")).agg(
            count("*").alias("files"),
            F.sum(length).alias("bytes"),
            is_compact.alias("is_compact"),
        )

    def compact(self) -> set[int]:
        """Rewrite the months that need compaction and return them. Other months are left untouched.

        New files are committed only after their row counts match the old ones. Old files are not deleted, so
        in-flight queries can finish; ``folders_in_use`` lists the directories that must be retained.
        """
        rewritten_months = set()
        target_file_bytes = math.sqrt(SMALL_FILE_BYTES * LARGE_FILE_BYTES)
        for _ in range(MAX_PASSES):
            months_to_compact = self.file_sizes().filter("NOT is_compact").collect()
            if not months_to_compact:
                return rewritten_months
            self._rewrite(
                {
                    row.month: max(1, round(row.bytes / target_file_bytes))
                    for row in months_to_compact
                }
            )
            rewritten_months |= {row.month for row in months_to_compact}
        raise RuntimeError(
            f"some months are still not compact after {MAX_PASSES} passes"
        )

    def folders_in_use(self) -> list[str]:
        return [path for paths in self._table.folders().values() for path in paths]

    def _rewrite(self, file_counts: dict[int, int]) -> None:
        """Rewrite each month into evenly sized files, hashing on row position so duplicates do not cause skew.

        Each output file gets its own task. Hash partitioning would give some tasks several files and others none.
        """
        versions = self._table.versions
        old_df = self._table.read(file_counts)
        version = versions.latest_version() + 1
        plan_rows = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
        plan_df = broadcast_if_small(
            create_literal_df(
                self._spark, plan_rows, "month int, files int, first_task int"
            )
        )
        repartitioned_df = (
            old_df.withColumn(
                "part", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(plan_df, "month")
            .select(*old_df.columns, pmod("part", "files").alias("part"), "first_task")
            .repartitionById(
                sum(file_counts.values()), (col("first_task") + col("part")).cast("int")
            )
            .drop("first_task")
        )

        def validate_row_counts() -> dict:
            new_df = self._spark.read.parquet(versions.folder(version))
            before, after = (
                dict(df.groupBy("month").count().collect()) for df in (old_df, new_df)
            )
            if before != after:
                raise RowCountMismatch(
                    f"compacting {versions.path} turned the months' rows from {before} into {after}"
                )
            return {}

        self._table.change(repartitioned_df, file_counts, version, validate_row_counts)


def compact_and_report(store: TripStore) -> DataFrame:
    """Compact a store and report each month's trips, revenue, deliveries and file counts before and after."""
    sizes_before_df = store.file_sizes()
    store.compact()
    monthly_stats_df = (
        store.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue_usd"),
            count_distinct("source_file").alias("source_files"),
        )
    )
    return (
        monthly_stats_df.select("*", pickup_month())
        .join(sizes_before_df.selectExpr("month", "files AS files_before"), "month")
        .join(
            store.file_sizes().selectExpr(
                "month", "files AS files_after", "bytes AS bytes_after"
            ),
            "month",
        )
        .drop("month")
    )
