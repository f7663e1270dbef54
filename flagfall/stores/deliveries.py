"""A table loaded incrementally by source file, where a reissued file replaces its previous revision."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    left,
    lit,
    max_by,
    regexp_replace,
    when,
)

from flagfall.functions.columns import has_column
from flagfall.operators.features import kept_trips, pickup_month, year_month
from flagfall.operators.joins import broadcast_if_small, filter_by_values
from flagfall.operators.measures import measures, aggregate_trips
from flagfall.sources.damage import check_delivery_integrity
from flagfall.sources.sinks import (
    repartition_for_write,
    require_no_path_overlap,
    write_table,
)
from flagfall.stores.versions import VersionedTable
from flagfall.workspace import materialize

FIRST_REVISION = 0
MAX_SKIPPED_REVISIONS = 2_000
# Spark pushes a NOT IN predicate down to the Parquet reader only if it has at most this many values.
_NAMES_PER_FILTER = 10


class DeliveryStore:
    """Rows derived from monthly files, with a ledger that tracks each file's active revision.

    Loads are atomic and idempotent. Each writes one new directory per source file, then commits the ledger. Readers
    see the previous snapshot until the commit, and retrying an interrupted load rewrites the same directories. No
    file is partially replaced or loaded twice, and rows from other files are never rewritten.

    ``prepare`` transforms raw records into the rows to store; it must preserve ``source_file``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prepare: Callable[[DataFrame], DataFrame] = kept_trips,
    ):
        self._rows = VersionedTable(spark, f"{path}/rows")
        self._ledger = VersionedTable(spark, f"{path}/ledger")
        self._prepare = prepare

    def last_run(self) -> int:
        """Return the run number of the last load that changed the store, or 0 before the first load."""
        return self._ledger.latest_version()

    def ledger(self) -> DataFrame:
        """Return each loaded file's ``revision``, ``raw_rows``, ``loaded_in_run`` and ``delivery`` partition."""
        return self._ledger.read()

    def read(
        self, files_df: DataFrame | None = None, run: int | None = None
    ) -> DataFrame:
        """Read each file's active rows with their ``revision``, optionally limited to ``files_df`` or as of ``run``."""
        run = run or self.last_run()
        ledger_df = self._ledger.read(run).withColumnRenamed("loaded_in_run", "version")
        stored_df = self._rows.read_all(run)
        if files_df is not None:
            ledger_df = ledger_df.join(files_df, "source_file", "left_semi")
            stored_df = filter_by_values(stored_df, ledger_df, "delivery")
        active_df = stored_df.join(
            broadcast_if_small(ledger_df), ["version", "delivery", "source_file"]
        )
        return active_df.select(*stored_df.columns, "revision").drop(
            "version", "delivery"
        )

    def load(self, raw_df: DataFrame) -> int:
        """Load files that are new or have a higher ``revision`` than the stored one, and return the file count.

        A missing ``revision`` column defaults to ``FIRST_REVISION``. Only a file's highest revision is used, even
        if all its records are filtered out, so revisions can arrive out of order or more than once.
        """
        if not has_column(raw_df, "revision"):
            raw_df = raw_df.withColumn("revision", lit(FIRST_REVISION))
        run = self.last_run() + 1
        if run > 1:
            raw_df = _exclude_loaded_revisions(raw_df, self._ledger.read(run - 1))
        incoming_df = _get_latest_revisions(raw_df).withColumns(
            {"loaded_in_run": lit(run), "delivery": _folder_name()}
        )
        loaded_df = self._ledger.read(run - 1) if run > 1 else incoming_df.limit(0)
        pending_df = materialize(_filter_newer_revisions(incoming_df, loaded_df))
        file_count = pending_df.count()
        if file_count == 0 and run > 1:
            return 0

        output_df = self._rows_of(
            filter_by_values(raw_df, pending_df, "source_file"),
            broadcast_if_small(pending_df),
        )
        output_df = repartition_for_write(output_df, "delivery", max_folders=file_count)
        self._rows.publish(
            self._rows.with_stored_columns(output_df, run - 1), run, ["delivery"]
        )
        ledger_df = loaded_df.join(pending_df, "source_file", "left_anti").unionByName(
            pending_df
        )
        self._ledger.publish(ledger_df, run)
        return file_count

    def _rows_of(self, raw_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        """Prepare the rows of the given revisions and add the ``delivery`` partition column."""
        matched_df = (
            raw_df.join(revisions_df, ["source_file", "revision"], "left_semi")
            .select(*raw_df.columns)
            .drop("revision")
        )
        prepared_df = self._prepare(matched_df)
        return prepared_df.join(
            revisions_df.select("source_file", "delivery"), "source_file"
        ).select(*prepared_df.columns, "delivery")


def get_load_history(store: DeliveryStore) -> DataFrame:
    """Return the load run, raw row count, stored trip count and revenue for each source file."""
    totals_df = aggregate_trips(store.read(), "source_file")
    measure_cols = measures(stored_trips="trips", total_revenue_usd="revenue")
    history_df = store.ledger().join(totals_df, "source_file", "left")
    return history_df.select(
        "source_file", "loaded_in_run", "raw_rows", *measure_cols
    ).fillna(0)


def load_valid_deliveries(spark: SparkSession, raw_dir: str, path: str) -> DataFrame:
    """Load a raw directory into the trip store at ``path``, skipping any delivery that contains a corrupt file.

    Corrupt files and their failure reasons are recorded in ``path/damaged_files``. A later load picks up repaired
    deliveries. Returns each delivery's status (``loaded`` or ``damaged``), stored trip count and revenue.
    """
    require_no_path_overlap(spark, path, raw_dir)
    store = DeliveryStore(spark, path)
    loaded_files = (
        {entry.source_file for entry in store.ledger().collect()}
        if store.last_run()
        else set()
    )
    check_result = check_delivery_integrity(spark, raw_dir, skipped=loaded_files)
    corrupt_df = (
        write_table(check_result.damaged_files, f"{path}/damaged_files")
        .frame.select("source_file")
        .distinct()
    )
    store.load(check_result.records)
    status = (
        when(isnull("loaded_in_run"), "damaged").otherwise("loaded").alias("status")
    )
    deliveries_df = get_load_history(store).join(corrupt_df, "source_file", "full")
    return deliveries_df.select(
        "source_file", status, "stored_trips", "total_revenue_usd"
    ).fillna(0)


def summarize_by_file_and_month(store: DeliveryStore) -> DataFrame:
    """Return the active revision, trip count and revenue per source file and pickup month."""
    return aggregate_trips(
        store.read(), "source_file", "revision", pickup_month()
    ).select(
        "source_file",
        year_month(),
        "revision",
        *measures(trip_count="trips", total_revenue_usd="revenue"),
    )


def _exclude_loaded_revisions(raw_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Skip loaded revisions via predicate pushdown. Any beyond ``MAX_SKIPPED_REVISIONS`` are read, then filtered."""
    largest_entries = loaded_df.orderBy(desc("raw_rows")).head(MAX_SKIPPED_REVISIONS)
    for revision in {entry.revision for entry in largest_entries}:
        file_names = [
            entry.source_file for entry in largest_entries if entry.revision == revision
        ]
        for offset in range(0, len(file_names), _NAMES_PER_FILTER):
            is_listed = col("source_file").isin(
                file_names[offset : offset + _NAMES_PER_FILTER]
            )
            raw_df = raw_df.filter(~is_listed | (col("revision") > revision))
    return raw_df


def _get_latest_revisions(raw_df: DataFrame) -> DataFrame:
    revision_counts_df = raw_df.groupBy("source_file", "revision").count()
    return revision_counts_df.groupBy("source_file").agg(
        F.max("revision").alias("revision"),
        max_by("count", "revision").alias("raw_rows"),
    )


def _filter_newer_revisions(incoming_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    stored_revisions_df = loaded_df.select(
        "source_file", col("revision").alias("stored_revision")
    )
    return (
        incoming_df.join(stored_revisions_df, "source_file", "left")
        .filter("stored_revision IS NULL OR revision > stored_revision")
        .drop("stored_revision")
    )


def _folder_name() -> Column:
    """Build a filesystem-safe partition name. Collisions are harmless because rows keep their exact ``source_file``."""
    safe_name = left(regexp_replace("source_file", "[^A-Za-z0-9._-]", "_"), lit(100))
    return when(safe_name == "", "unnamed").otherwise(safe_name)
