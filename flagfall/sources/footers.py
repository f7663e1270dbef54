"""Read Parquet footer metadata, for folders that may contain mixed schemas or corrupt files."""

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from flagfall.sources import filesystem

READER_THREADS = 32


class Footer(NamedTuple):
    """A Parquet file's schema string and row count, or the error message if its footer is unreadable."""

    path: str
    columns: str = ""
    rows: int = 0
    error: str | None = None


def read_footers(spark: SparkSession, files: Iterable[str]) -> list[Footer]:
    """Read the footers in parallel, opening each file once and reading no row data."""

    def read_footer(path: str) -> Footer:
        try:
            return Footer(path, *filesystem.read_parquet_summary(spark, path))
        except (Py4JJavaError, PySparkException) as error:
            return Footer(
                path, error=str(getattr(error, "java_exception", error)).splitlines()[0]
            )

    with ThreadPoolExecutor(READER_THREADS) as pool:
        return list(pool.map(read_footer, files))


def group_files_by_layout(footers: Iterable[Footer]) -> list[list[str]]:
    """Group glob-escaped file paths by schema. Raise ``ValueError`` if any file is unreadable."""
    files_by_schema = defaultdict(list)
    for footer in footers:
        if footer.error:
            raise ValueError(f"{footer.path} cannot be read: {footer.error}")
        files_by_schema[footer.columns].append(filesystem.literal_glob(footer.path))
    return list(files_by_schema.values())
