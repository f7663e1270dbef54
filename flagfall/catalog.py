"""Catalog of built-in jobs and the reference SQL that defines their expected results.

A job is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. If its result can be
expressed exactly in SQL, the package's ``sql`` folder has a file named after the job. The SQL targets DuckDB
and favours clarity over speed; the tests validate each job against it.
"""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "reports",
    "sources",
    "quality",
    "stores",
    "analytics",
    "estimates",
    "models",
    "streaming",
)

# Shared CTEs that any job's SQL can reference by file stem, listed in dependency order.
SHARED_SQL = (
    "operators/sql/checked_records.sql",
    "operators/sql/checked_trips.sql",
    "operators/sql/timed_trips.sql",
    "operators/sql/kept_trips.sql",
    "analytics/sql/located_records.sql",
    "reports/sql/standard_reports.sql",
    "sources/sql/layout_columns.sql",
    "sources/sql/lookup_edition.sql",
    "sources/sql/unified_records.sql",
    "stores/sql/current_trips.sql",
)


def discover_queries() -> dict[str, Query]:
    """Return all jobs keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"flagfall.{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def load_query_sql(query: Query) -> str | None:
    """Return the job's reference SQL as one DuckDB statement over the input tables, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_sql(path.read_text(encoding="utf-8")) if path.is_file() else None
    )


def prepend_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    ctes: list[str] = []
    for path in (Path(__file__).parent / name for name in reversed(SHARED_SQL)):
        if any(path.stem in sql for sql in (statement, *ctes)):
            ctes.insert(0, f"{path.stem} AS (\n{path.read_text(encoding='utf-8')})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
