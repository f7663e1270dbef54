"""Tests for the quality classifier: held-out accuracy, feature interactions and edge-case scoring."""

import zlib

import numpy as np
import pytest

from flagfall.llm import quality, queries
from tests.compare import column_values, to_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """A text that is spoilt on purpose."""
    return generate_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_text(n) if n % 4 else generate_low_quality_text(n))
        for n in range(200)
    ]
    return table(spark, [*rows, (None, "nameless"), (200, None)])


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    return add_conflicting_columns(
        table(
            spark, [(n, int(n % 4 > 0)) for n in range(200)] + edge_cases, LABEL_SCHEMA
        ),
        "text",
        "label",
    )


@pytest.fixture(scope="module")
def model(docs, labels) -> quality.QualityModel:
    return quality.fit_quality_model(
        add_conflicting_columns(docs, "quality", "label", "measures"), labels
    )


def test_predicts_held_out_labels(spark, large_dir):
    scores = queries.quality_scores(spark, large_dir)
    rows = scores.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    held_out = [row for row in rows if row.held_out and row.quality is not None]

    assert len(rows) == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.97
        )


def test_held_out_labels_do_not_leak_into_training(spark, docs):
    def train_weights(flip: bool) -> list:
        label_rows = [
            (n, int((n % 4 > 0) != (flip and zlib.crc32(str(n).encode()) % 5 == 0)))
            for n in range(200)
        ]
        return [
            values.tolist()
            for values in queries.train_quality_classifier(
                docs, table(spark, label_rows, LABEL_SCHEMA)
            ).tables.values()
        ]

    assert train_weights(flip=True) == train_weights(flip=False)


def test_pairwise_model_learns_interaction_that_additive_model_misses():
    features = np.random.default_rng(0).random((4_000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def accuracy(model: quality.QualityModel) -> float:
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    additive, pairwise = (
        quality.boost(features[:3_000], labels[:3_000], num_pairs, cycles=40)
        for num_pairs in (0, 1)
    )
    assert (1, 3) in pairwise.tables
    assert accuracy(additive) < 0.6 and accuracy(pairwise) > 0.95


def test_training_collects_at_most_max_rows(docs, labels, monkeypatch):
    monkeypatch.setattr(quality, "boost", lambda features, *_: features.shape)
    assert quality.fit_quality_model(docs.union(docs), labels, max_rows=30) == (
        30,
        len(quality.FEATURE_NAMES),
    )


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(None, generate_text(901))] * 2,
        (4, generate_text(902) + generate_low_quality_text(903) * 1_000),
    ]
    scored_df = quality.score_quality(
        add_conflicting_columns(table(spark, rows)), model
    )
    scores = column_values(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4] > 0.9 and scores[5] < 0.1


def test_quality_filter_preserves_all_columns(spark, model):
    docs = add_conflicting_columns(
        table(spark, [(1, generate_text(901)), (2, generate_low_quality_text(902))])
    )
    assert to_rows(quality.filter_by_quality(docs, model, 0.3)) == to_rows(docs)[:1]
    assert to_rows(quality.filter_by_quality(table(spark, []), model, 0.3)) == []


def test_empty_labels_give_neutral_scores(spark, docs):
    untrained_model = quality.fit_quality_model(docs, table(spark, [], LABEL_SCHEMA))
    assert set(
        column_values(quality.score_quality(docs, untrained_model), "score")
    ) == {0.5}
