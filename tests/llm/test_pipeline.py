"""End-to-end tests for the corpus pipeline, where each stage processes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, translate

import corpus_pipeline
from flagfall.llm.tables import store
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import table, add_conflicting_columns


def collect_stage_results(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := store(stage(spark, docs, data_dir)))
    return results


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    """Sample documents plus SimHash near-duplicates made by changing a letter's case, since the sample has none."""
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet")
    overrides = {"doc_id": col("doc_id") + 10**6, "text": translate("text", "T", "t")}
    return sample.union(sample.filter("doc_id < 20").withColumns(overrides))


@pytest.fixture(scope="module")
def results(spark, docs, sample_dir) -> list:
    return collect_stage_results(spark, docs, sample_dir)


def test_stages_filter_deduplicate_mix_and_tokenize(spark, docs, results, sample_dir):
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(to_rows(df)) for df in (docs, *results[:4])
    )
    labels = dict(
        to_rows(
            spark.read.parquet(f"{sample_dir}/labels.parquet").select(
                "doc_id", "quality"
            )
        )
    )
    label_counts = Counter(labels.values())
    filtered_label_counts = Counter(labels.get(row[0]) for row in filtered)

    assert all(df.dtypes == docs.dtypes for df in results[:4])
    assert (
        raw.keys()
        > filtered.keys()
        > exact_deduped.keys()
        > near_deduped.keys()
        > mixed.keys()
    )
    assert (
        filtered_label_counts[1] > 0.99 * label_counts[1]
        and filtered_label_counts[0] < 0.05 * label_counts[0]
    )
    assert sorted(row[1].split() for row in exact_deduped) == sorted(
        map(list, {tuple(row[1].split()) for row in filtered})
    )
    assert set(mixed.values()) == {1, 2}
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows.elements())
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert Counter(column_values(results[4], "doc_id")) == Counter(
        row[0] for row in mixed.elements()
    )


def test_full_run_matches_stage_by_stage_output(spark, results, sample_dir):
    assert_same_rows(
        to_rows(corpus_pipeline.run(spark, sample_dir)), to_rows(results[4])
    )


def test_each_stage_handles_edge_case_rows(spark, docs, results, sample_dir):
    text = results[2].orderBy("n_chars").tail(1)[0].text
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        *[(3, text, "en", "a", 1)] * 2,
        (4, "\n".join([text] * 40), None, "a"),
    ]
    edge_case_docs = add_conflicting_columns(
        table(spark, rows, docs.schema.toDDL()), "token_ids", "decoded", "n_tokens"
    )

    id_counts = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        result = stage(spark, edge_case_docs, sample_dir)
        assert (
            result.columns == edge_case_docs.columns
            or stage is corpus_pipeline.tokenize
        )
        id_counts[stage_name] = Counter(column_values(result, "doc_id"))

    assert (
        id_counts["quality_classifier"][3] == 2
        and id_counts["quality_classifier"][None] == 1
    )
    assert id_counts["exact_dedup"] == Counter([1, 3, 4])
    assert id_counts["simhash_near_dedup"] == Counter([1, 3])
    assert id_counts["mix_sources"].keys() == {None, 3, 4}
    assert id_counts["byte_level_bpe"] == Counter(row[0] for row in rows)


def test_empty_input_returns_no_rows_at_every_stage(spark, docs, sample_dir):
    assert [
        df.count() for df in collect_stage_results(spark, docs.limit(0), sample_dir)
    ] == [0] * 5
