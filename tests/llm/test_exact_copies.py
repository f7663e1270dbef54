"""Tests for exact deduplication: correct groups, and a Bloom filter with no false negatives and few false positives."""

import hashlib

import pytest
from pyspark.sql.functions import col, create_map, lit

from flagfall.llm import queries
from flagfall.llm.exact_copies import (
    MAX_BROADCAST_BLOCKS,
    drop_copies,
    mark_copies,
    split_by_bloom_filter,
)
from flagfall.plans.interactive import explain_text
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    assert_no_python_udfs_or_cross_joins,
    table,
    add_conflicting_columns,
)

LONG_TEXT = "word " * 400_000
# Each row is (doc_id, text, normalized text, expected keep_id).
EDGE_CASE_ROWS = [
    (2, "a b", "a b", 1),
    (1, "a \t\r\n\v\fb", "a b", 1),
    (None, "a\nb", "a b", 1),
    (3, " a b", " a b", 3),
    (4, "A b", "A b", 4),
    (5, "a\xa0b", "a\xa0b", 5),
    (7, "", "", 6),
    (6, None, "", 6),
    (8, "twice", "twice", 8),
    (8, "twice", "twice", 8),
    (None, "nameless", "nameless", None),
    (10, LONG_TEXT + "x", LONG_TEXT + "x", 10),
    (11, LONG_TEXT + "y", LONG_TEXT + "y", 11),
    (12, LONG_TEXT + " y", LONG_TEXT + "y", 11),
]


@pytest.fixture
def odd_docs(spark):
    return add_conflicting_columns(
        table(spark, EDGE_CASE_ROWS),
        "keep_id",
        "text_sha256",
        "kept",
        "repeated",
        "bits",
    )


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    assert_query_matches_sql(spark, queries.exact_duplicates, sample_dir)
    assert_no_python_udfs_or_cross_joins(
        drop_copies(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_marks_duplicates_in_edge_case_rows(odd_docs):
    normalized_texts = [row[2] for row in EDGE_CASE_ROWS]
    expected = [
        (
            doc_id,
            keep_id,
            normalized_texts.count(text),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, _, text, keep_id in EDGE_CASE_ROWS
    ]
    assert_same_rows(to_rows(mark_copies(odd_docs)), expected)


def test_keeps_one_complete_row_per_duplicate_group(odd_docs):
    deduplicated = drop_copies(
        odd_docs.withColumn("tags", create_map(lit("a"), lit(1)))
    ).drop("tags")
    assert deduplicated.columns == odd_docs.columns
    expected_docs = {
        (doc_id, text)
        for doc_id, text, _, keep_id in EDGE_CASE_ROWS
        if doc_id == keep_id
    }
    assert_same_rows(
        to_rows(deduplicated),
        [row for row in set(to_rows(odd_docs)) if row[:2] in expected_docs],
    )


@pytest.mark.parametrize("max_blocks", [MAX_BROADCAST_BLOCKS, 50])
def test_bloom_filter_has_no_false_negatives_after_counter_overflow_or_folding(
    spark, max_blocks
):
    sizes = [*range(2, 70), 256, 4_096, 20_000]
    duplicates = table(spark, zip(sizes), "size long").selectExpr(
        "explode(array_repeat(-size, int(size))) AS id"
    )
    unique, candidates = split_by_bloom_filter(
        spark.range(40_000).union(duplicates),
        col("id"),
        40_000 + sum(sizes),
        max_blocks,
    )

    unique_ids = column_values(unique, "id")
    assert min(unique_ids) >= 0
    assert len(unique_ids) + candidates.count() == 40_000 + sum(sizes)
    assert len(unique_ids) > (39_600 if max_blocks > 50 else 0)
    assert "hashpartitioning" not in explain_text(unique)


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert to_rows(operator(table(spark, []))) == []
