"""Parquet table writers with post-write validation."""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64
from pyspark.sql.types import DatetimeType, IntegralType, StringType

from flagfall.functions.columns import quoted
from flagfall.operators import reduction
from flagfall.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
MIN_FILE_ROWS, MAX_FILE_ROWS = 100_000, 20_000_000

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Spark by default packs at most 32 files into a scan task, so one task can keep a file open for each delivery it reads.
MAX_OPEN_FILES = 40

# Partitioning must be deterministic across task retries, and floating-point sums can vary between attempts.
_REPEATABLE_TYPES = (DatetimeType, IntegralType, StringType)

# Glob for Spark output: part files, partition directories, markers and checksums.
_OUTPUT_NAMES = "{part-*,*=*,_*,.*.crc}"

# Override cluster defaults to always overwrite the whole table and write a success marker on completion.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class RowCountMismatch(RuntimeError):
    """Raised when a written table does not have the expected row count."""


class StoredTable(NamedTuple):
    """A table read back after a write, with its row count."""

    frame: DataFrame
    rows: int


def require_no_path_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if the output equals, contains or is inside an input path, as writing could overwrite or pollute it."""
    for source in inputs:
        if filesystem.contains_path(spark, output, source) or filesystem.contains_path(
            spark, source, output
        ):
            raise ValueError(f"the output {output} overlaps the input {source}")


def rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Return a per-file row limit that lets readers use all cores, even if a single task writes the table."""
    return min(
        max(row_count // spark.sparkContext.defaultParallelism, MIN_FILE_ROWS),
        MAX_FILE_ROWS,
    )


def repartition_for_write(
    df: DataFrame, partition_col: str, max_folders: int | None = None
) -> DataFrame:
    """Repartition if needed so a write partitioned by ``partition_col`` sorts at most about ``TASK_ROWS`` per task.

    Shuffles only if a larger task would hit the concurrent writer limit and fall back to sorting. The shuffle
    balances rows across tasks and splits large output partitions. The check takes one pass over the column, and is
    skipped if ``max_folders``, an upper bound on its cardinality, is below the writer limit.
    """
    spark = df.sparkSession
    max_writers = int(spark.conf.get(OPEN_FILES_SETTING, str(MAX_OPEN_FILES)))
    if max_folders is not None and max_folders < max_writers:
        return df

    files_df = (
        df.select(spark_partition_id(), quoted(partition_col))
        .toDF("task", "folder")
        .groupBy("task", "folder")
        .count()
    )
    tasks_df = files_df.groupBy("task").agg(
        F.sum("count").alias("rows"), (count("*") >= max_writers).alias("sorts")
    )
    total_rows, max_sort_rows = tasks_df.select(
        F.sum("rows"), F.max(when(col("sorts"), col("rows")))
    ).first()
    if (max_sort_rows or 0) <= reduction.TASK_ROWS:
        return df

    task_count = max(
        math.ceil(total_rows / reduction.TASK_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    deterministic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _REPEATABLE_TYPES)
    ]
    salt = xxhash64(quoted(partition_col), *deterministic_cols)
    return df.repartitionByRange(
        task_count, quoted(partition_col), spark_partition_id(), salt
    )


def replace_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_rows: int = MAX_FILE_ROWS,
) -> None:
    """Overwrite the Parquet table at ``path``. Each task writes its own files.

    Raises if the path contains anything other than complete or partial Spark output. Raw part files are
    indistinguishable from output, so jobs also protect their inputs with ``require_no_path_overlap``.
    """
    spark = frame.sparkSession
    if filesystem.is_file(spark, path) or not filesystem.all_entries_match(
        spark, path, _OUTPUT_NAMES
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier table, and is not replaced"
        )
    writer = frame.write.mode("overwrite").options(
        **_WRITE_OPTIONS, maxRecordsPerFile=file_rows
    )
    with _use_concurrent_writers(spark) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path)


def write_table(
    frame: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
    file_rows: int = MAX_FILE_ROWS,
) -> StoredTable:
    """Overwrite a table, read it back and validate its row count.

    Rows are counted during the write, so the input is computed only once. Pass ``expected_rows`` to validate
    against an independent count.
    """
    if expected_rows is None:
        observation = Observation()
        frame = frame.observe(observation, count("*").alias("rows"))
    replace_table(frame, path, partition_by, file_rows)
    if expected_rows is None:
        expected_rows = observation.get["rows"]

    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    actual_rows = stored_df.count()
    if actual_rows != expected_rows:
        raise RowCountMismatch(
            f"{path} holds {actual_rows:,} rows instead of {expected_rows:,}"
        )
    return StoredTable(stored_df, actual_rows)


def reuse_or_write(
    spark: SparkSession, path: str, cache_key: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a cached derived table, recomputing it unless it was written with the same ``cache_key`` for its inputs."""
    schema_file = f"{path}/_from_{hashlib.sha256(cache_key.encode()).hexdigest()}"
    if not filesystem.exists(spark, schema_file):
        df = compute()
        replace_table(df, path)
        filesystem.write_text_atomic(spark, schema_file, df.schema.toDDL())
    return spark.read.schema(filesystem.read_text(spark, schema_file)).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a success marker from a completed write."""
    return filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, path: str) -> None:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"there is no complete table at {path}")


def read_complete_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, raising if its write did not complete."""
    require_complete(spark, path)
    return spark.read.parquet(path)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    Without them, each task first sorts all its rows by output partition, using over ten times their encoded size in
    memory. A task that reaches ``MAX_OPEN_FILES`` partitions still sorts its remaining rows;
    ``repartition_for_write`` keeps that sort small.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)
