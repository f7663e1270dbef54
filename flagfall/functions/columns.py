"""Helpers for resolving, quoting and reshaping columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, wraps
from itertools import chain
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnan, isnull, lit, stack, when

ColumnOrName = Column | str
T = TypeVar("T")


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by ``build`` for the lifetime of the SparkContext.

    Each Column operation makes several JVM calls, which adds up for expressions used by every job.
    """
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a source column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether a column exists, ignoring case: sources use both ``PULocationID`` and ``pulocationid``."""
    return name.lower() in (column.lower() for column in df.columns)


def is_missing(name: str, data_type: str) -> Column:
    """Return true for null, or for NaN in a floating-point column. Empty strings do not count as missing."""
    is_null = isnull(quoted(name))
    return (
        is_null | isnan(quoted(name)) if data_type in ("double", "float") else is_null
    )


def map_code_to_name(
    code: ColumnOrName, names: Mapping[int, str], default: str | None = None
) -> Column:
    """Look up a code's name in a small mapping. Null and unmapped codes return ``default``."""
    lookup_array = lit([names.get(index, default) for index in range(max(names) + 1)])
    code = as_column(code)
    return when(code.isin(*names), get(lookup_array, code.cast("int"))).otherwise(
        default
    )


def explode_rows(column_names: Sequence[str], *rows: Sequence[ColumnOrName]) -> Column:
    """Expand each input row into one row per entry in ``rows``, each listing its values in ``column_names`` order."""
    return stack(lit(len(rows)), *chain.from_iterable(rows)).alias(*column_names)
