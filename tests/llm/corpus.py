"""Helpers for building small test corpora and checking results. All texts and addresses are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.catalog import Query, load_query_sql
from flagfall.plans.interactive import explain_text
from tests.compare import assert_matches_sql

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ke lo mi nu pra sto vel dor én".split()
# The operators' intermediate column names, plus one name that needs quoting.
INTERNAL_COLUMN_NAMES = "id key row hash block node group bucket change known found score size count a.b".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal and extra name to test name collisions. Each holds its own name as a literal."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, with about 40 words per line."""
    rng = random.Random(seed)
    text = ""
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        text += word + (
            ".\n"
            if position % 40 == 0 or position == num_words
            else rng.choice([" "] * 10 + [", ", ". "])
        )
    return text.strip()


def brute_force_components(
    items: Sequence, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each item's connected component as a set of indices, computed by checking every pair."""
    components = [{index} for index in range(len(items))]
    for i in range(len(items)):
        for j in range(i):
            if j not in components[i] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    plan = explain_text(df, "simple")
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    ), plan


def assert_query_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    assert_matches_sql(query(spark, data_dir), data_dir, load_query_sql(query))
