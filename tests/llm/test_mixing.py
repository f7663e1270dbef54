"""Tests for source mixing: weighted and capped targets, fixed-size blocks, even interleaving and determinism."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from flagfall.llm import queries, tables
from flagfall.llm.mixing import SourceMixture, round_robin_weights, weights_by_source
from flagfall.plans.interactive import explain_text
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    table,
    add_conflicting_columns,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 5, "books": 3, "code": 2}


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_passes: float
) -> dict:
    """Allocate the budget by weight, cap each source at ``max_passes`` times its size, and redistribute the excess."""
    shares = {
        source: budget * weights[source] / sum(weights[other] for other in sizes)
        for source in sizes
    }
    capped = {
        source: max_passes * size
        for source, size in sizes.items()
        if shares[source] > max_passes * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped
        | reference_allocation(
            uncapped, weights, budget - sum(capped.values()), max_passes
        )
        if capped
        else shares
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = cycle(["web", "web", "books", "code"])
    return table(
        spark,
        [(n, "word " * (n * 7 % 90), next(sources)) for n in range(400)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(docs) -> SourceMixture:
    return SourceMixture(docs, weights_by_source(WEIGHTS), volume=1.1, block_words=50)


@pytest.fixture(scope="module")
def schedule(mix) -> list:
    return mix.schedule().orderBy("slot", "offset").collect()


def test_query_meets_redistributed_targets_to_nearest_word(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    word_counts = {
        doc.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc.text)) for doc in docs
    }
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        sizes[doc.source] += word_counts[doc.doc_id]
    targets = reference_allocation(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5 * sizes.total(), 2
    )

    usage = queries.source_mix(spark, sample_dir)

    rows = usage.collect()
    for row in rows:
        sampled_words[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 2) * row.size
        )
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts.items())
    assert sampled_words == pytest.approx(targets, abs=0.51)
    assert_no_python_udfs_or_cross_joins(usage)


def test_blocks_are_full_ordered_and_non_overlapping_within_an_epoch(schedule):
    words_per_slot = Counter()
    slots_by_source = defaultdict(list)
    next_word = Counter()
    for span in schedule:
        assert (span.offset, span.first_word) == (
            words_per_slot[span.slot],
            next_word[span.doc_id, span.epoch],
        )
        words_per_slot[span.slot] += span.words
        next_word[span.doc_id, span.epoch] += span.words
        if span.offset == 0:
            assert span.block == len(slots_by_source[span.source])
            slots_by_source[span.source].append(span.slot)
    assert {
        words_per_slot[slot]
        for slots in slots_by_source.values()
        for slot in slots[:-1]
    } == {50}


def test_every_schedule_prefix_matches_target_proportions(schedule):
    sources = [span.source for span in schedule if span.offset == 0]
    block_counts = Counter()
    assert len(sources) > 300
    for source in sources:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - block_counts.total() * weight / 10) <= 4
            for name, weight in WEIGHTS.items()
        )


def test_schedule_order_depends_on_seed_not_partitioning(docs, schedule):
    def collect_schedule(df, seed: int) -> list:
        mix = SourceMixture(
            df, weights_by_source(WEIGHTS), volume=1.1, block_words=50, seed=seed
        )
        return mix.schedule().orderBy("slot", "offset").collect()

    assert collect_schedule(docs.repartition(5), seed=0) == schedule
    assert collect_schedule(docs, seed=1) != schedule


def test_document_repeat_counts_match_rounded_usage(mix):
    repeat_counts = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
        if row.size
    }
    assert Counter(column_values(mix.documents(), "doc_id")) == Counter(repeat_counts)


def test_documents_are_not_shuffled_when_counts_exceed_broadcast_limit(
    docs, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1_000)
    mixed = SourceMixture(
        docs, weights_by_source(WEIGHTS), volume=1.1, block_words=50
    ).documents()
    assert "hashpartitioning" not in explain_text(mixed)


def test_samples_only_enough_duplicate_rows_to_meet_target(spark):
    duplicates = table(
        spark, [(1, "four words in all", None)] * 10, DOCUMENT_WITH_SOURCE_SCHEMA
    )
    assert (
        SourceMixture(duplicates, round_robin_weights([1]), volume=1.37)
        .documents()
        .count()
        == 14
    )


def test_handles_edge_case_rows(spark, without_broadcasts):
    rows = [
        *[(1, "one two\tthree", "Z")] * 2,
        (2, "long " * 300_000, "a"),
        (3, None, "b"),
        (4, " \n", "b"),
        (None, "no\xa0id here", "é"),
        (5, "no source at all", None),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        "taken",
        "target",
        "source_size",
        "weight",
    )
    mix = SourceMixture(docs, round_robin_weights([3, 1, 2]), volume=1.5)

    remainder = 1.5 * 300_012 - 24
    expected = [
        *[(1, 3, 6, 12.0, 6)] * 2,
        (2, 300_000, 300_000, remainder, remainder),
        (3, 0, 0, 0.0, 0),
        (4, 0, 0, 0.0, 0),
    ]
    assert_same_rows(
        to_rows(mix.usage().drop("source")),
        [*expected, (None, 2, 2, 4.0, 4), (5, 4, 4, 8.0, 8)],
    )
    mixed = mix.documents()
    assert mixed.columns == docs.columns
    assert Counter(column_values(mixed, "doc_id")) == {1: 4, 2: 1, None: 2, 5: 2}


def test_excludes_sources_without_positive_weight_and_enforces_max_passes(docs):
    targets = (
        SourceMixture(
            docs, weights_by_source({"code": 1, "books": -1}), volume=3, max_passes=1.5
        )
        .targets()
        .collect()
    )
    assert {row.source: row.target / row.source_size for row in targets} == {
        "code": 1.5,
        "books": 0,
        "web": 0,
    }


def test_empty_input_returns_empty_mixture(spark):
    assert (
        to_rows(
            queries.build_training_mixture(
                table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)
            ).usage()
        )
        == []
    )
