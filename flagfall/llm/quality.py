"""An interpretable text quality classifier whose log-odds are a sum of entries from small lookup tables.

The model is additive, with one table per feature and one for each of the strongest pairwise interactions. The tables
are fitted by cyclic gradient boosting of shallow trees (Lou et al., "Accurate Intelligible Models with Pairwise
Interactions", 2013). Features are computed from the text alone and need no word lists.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import combinations, pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from flagfall.llm.tables import (
    column,
    draw,
    lookup,
    materialize_with_metrics,
    text_or_empty,
    unique_column_name,
)
from flagfall.llm.tasks import with_batch_udf_column

BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".?",
    "commas": b",;:",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\n\v\f\r",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "words",
    "mean_word_length",
    "longest_word",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "words_per_line",
    "finished_lines",
    "repeated_line_bytes",
)
SENTENCE_TERMINATORS = (b".", b"?", b'"', "。".encode())
SHORT_WORD_BYTES = 3

MAX_BINS = 48
LEARNING_RATE = 0.1
LEAF_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges for each feature, and log-odds tables keyed by their features' indices in ``FEATURE_NAMES``."""

    intercept: float
    borders: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, measures: np.ndarray) -> np.ndarray:
        bins = _bin_features(measures, self.borders)
        log_odds = np.full(len(measures), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    pairs: int = 8,
    cycles: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Multiple labels for one id
    are averaged. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(
        column(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    numeric_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    mean_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    matched_labels, label_count = materialize_with_metrics(
        mean_labels.join(texts, "id", "left_semi"), count("*")
    )
    sampled_labels = lookup(draw(matched_labels, "id", max_rows, label_count))

    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(list(_extract_feature_matrix(batch)), pa.list_(pa.float64()))

    features_df = with_batch_udf_column(
        texts.join(sampled_labels, "id"),
        "measures",
        "array<double>",
        lambda: extract_features,
        col("text"),
    )
    sample = (
        features_df.drop("text")
        .distinct()
        .orderBy("lot", "measures")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boost(features, sample["label"].to_numpy(), pairs, cycles)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1, without a shuffle.

    Texts are not truncated, and null is scored as an empty string. Duplicate rows and other columns are preserved,
    an existing ``output`` column is replaced, and empty input produces empty output.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_feature_matrix(batch)))

    return with_batch_udf_column(
        docs,
        output,
        "double",
        lambda: score_batch,
        text_or_empty(text_column).cast("binary"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Keep rows with a ``score_quality`` of at least ``min_score``, preserving all columns regardless of name."""
    score_column = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, text_column, score_column)
        .filter(col(score_column) >= min_score)
        .drop(score_column)
    )


def measure(text: bytes) -> list[float]:
    """Compute a text's features in ``FEATURE_NAMES`` order. Most are fractions of its bytes, words or lines."""
    words = text.lower().split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    byte_count = len(text) or 1
    word_count = len(words) or 1
    line_count = len(lines) or 1
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_freqs = Counter(words)
    return [
        *(
            (len(text) - len(text.translate(None, byte_class))) / byte_count
            for byte_class in BYTE_CLASSES.values()
        ),
        len(words),
        word_lengths.sum() / word_count,
        word_lengths.max(initial=0),
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) / word_count,
        len(word_freqs) / word_count,
        max(word_freqs.values(), default=0) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        (len(set(pairwise(words))) + 1) / word_count,
        len(words) / line_count,
        sum(line.endswith(SENTENCE_TERMINATORS) for line in lines) / line_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / byte_count,
    ]


def boost(
    measures: np.ndarray, labels: np.ndarray, pairs: int, cycles: int
) -> QualityModel:
    """Fit the main effects, then the feature pairs whose four-quadrant split best explains the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    bin_edges = [_quantile_bin_edges(values) for values in measures.T]
    bins = _bin_features(measures, bin_edges)
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histograms(term: Term) -> list[np.ndarray]:
        shape = [len(bin_edges[feature_index]) + 1 for feature_index in term]
        probs = _sigmoid(log_odds)
        flat_bins = np.ravel_multi_index(bins[list(term)], shape)
        gradient_stats = labels - probs, probs * (1 - probs)
        return [
            np.bincount(flat_bins, stat, np.prod(shape)).reshape(shape)
            for stat in gradient_stats
        ]

    def boost_terms(terms: list[Term]) -> None:
        for term in terms * cycles:
            step = LEARNING_RATE * _fit_tree(*build_histograms(term), depth=2)
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[list(term)])]

    def score_interaction(term: Term) -> float:
        gradients, hessians = map(_quadrant_sums, build_histograms(term))
        return (gradients**2 / (hessians + LEAF_L2_PENALTY)).sum(axis=0).max()

    nonconstant_features = [
        feature_index for feature_index, edges in enumerate(bin_edges) if len(edges)
    ]
    boost_terms([(feature_index,) for feature_index in nonconstant_features])
    boost_terms(
        sorted(
            combinations(nonconstant_features, 2), key=score_interaction, reverse=True
        )[:pairs]
    )
    return QualityModel(intercept, bin_edges, tables)


def _extract_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([measure(text) for text in texts.to_pylist()], np.float64).reshape(
        -1, len(FEATURE_NAMES)
    )


def _quantile_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, placed at the midpoints of adjacent quantiles."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, MAX_BINS), method="nearest"))
        if len(values)
        else values
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _bin_features(measures: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, measures.T)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the four quadrant totals of a 2D histogram for a split just after each cell."""
    cumulative = sums.cumsum(axis=0).cumsum(axis=1)
    row_cumsum = cumulative[:, -1:]
    column_cumsum = cumulative[-1:]
    return np.array(
        [
            cumulative,
            row_cumsum - cumulative,
            column_cumsum - cumulative,
            cumulative[-1, -1] - row_cumsum - column_cumsum + cumulative,
        ]
    )


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to gradient and Hessian histograms and return the Newton step for each cell."""
    candidate_splits = []
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        cum_grad = gradients.sum(other_axes).cumsum()
        cum_hess = hessians.sum(other_axes).cumsum()
        gains = cum_grad**2 / (cum_hess + LEAF_L2_PENALTY) + (
            cum_grad[-1] - cum_grad
        ) ** 2 / (cum_hess[-1] - cum_hess + LEAF_L2_PENALTY)
        if len(gains) > 1:
            candidate_splits.append((gains[:-1].max(), axis, gains[:-1].argmax() + 1))
    if not candidate_splits:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + LEAF_L2_PENALTY)
        )
    _, axis, split_index = max(candidate_splits)
    children = zip(
        np.split(gradients, [split_index], axis),
        np.split(hessians, [split_index], axis),
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
