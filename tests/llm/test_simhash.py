"""Tests that SimHash fingerprints match a reference implementation and blocking finds all near-duplicate pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from flagfall.llm import queries, simhash
from flagfall.llm.linking import connected_components
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import (
    brute_force_components,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXTS = [
    "",
    " \t\n",
    "One",
    "one TWO",
    "a b c",
    "a b c d",
    "ÉÀ\xa0b\x1cc d\ve",
    generate_text(1, 900),
]


def reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_words]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprint_matches_reference(text, shingle_words, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 100)
    assert simhash.fingerprint(
        text.encode(), shingle_words
    ) % 2**64 == reference_fingerprint(text, shingle_words)


def test_fingerprint_does_not_truncate_long_text():
    assert simhash.fingerprint(
        b"a " * 200_000 + b"b " * 200_100, 3
    ) == simhash.fingerprint(b"b b b", 3)


@pytest.mark.parametrize("shared_blocks", [1, 2, 3])
def test_any_three_bit_flips_leave_a_block_mask_unaffected(shared_blocks):
    masks = simhash.build_block_masks(3, shared_blocks)
    assert all(
        any(mask & sum(flips) == 0 for mask in masks)
        for flips in combinations([1 << n for n in range(64)], 3)
    )


def test_splitting_skewed_blocks_preserves_connected_components(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    perturbations = [
        (centre, rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 8 + centres[:1] * 300
    ]
    fingerprints = sorted(
        {
            (centre ^ sum(1 << bit for bit in flips)) - 2**63
            for centre, flips in perturbations
        }
    )
    components = brute_force_components(
        fingerprints,
        lambda i, j: ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= 3,
    )

    edges = simhash.link_fingerprints(
        table(spark, zip(fingerprints), "node long"), 3, shared_blocks=2, slice_rows=16
    )

    expected = [
        (fingerprints[n], fingerprints[min(component)])
        for n, component in enumerate(components)
        if n != min(component)
    ]
    assert sorted(to_rows(connected_components(edges))) == expected


def test_simhash_duplicates_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            to_rows(
                spark.read.parquet(f"{sample_dir}/documents.parquet").select(
                    "doc_id", "text"
                )
            )
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = brute_force_components(
        fingerprints, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    actual_df = queries.simhash_duplicates(spark, sample_dir).drop("kept")
    assert sorted(to_rows(actual_df)) == [
        (doc_id, f"{fp:016x}", ids[min(c)], len(c))
        for doc_id, fp, c in zip(ids, fingerprints, components)
    ]


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(5, 30_000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (7, None),
        (3, ""),
        (3, " "),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(None, "nameless"), (4, generate_text(6))]
    return add_conflicting_columns(
        table(spark, rows), "fingerprint", "component_id", "first"
    )


def test_assigns_components_to_edge_case_rows(odd_docs):
    actual_df = simhash.find_near_duplicate_texts(odd_docs).drop("fingerprint")
    expected = [
        (9, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
        (7, 3, 3),
        *[(3, 3, 3), (5, 5, 2)] * 2,
        (None, None, 1),
        (4, 4, 1),
    ]
    assert_same_rows(to_rows(actual_df), [(*row, row[0] == row[1]) for row in expected])


def test_deduplication_keeps_one_full_row_per_component(odd_docs, without_broadcasts):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    rows = to_rows(deduplicated_df)
    assert set(rows) <= set(to_rows(odd_docs))
    assert sorted((row[0] for row in rows), key=str) == [3, 4, 4, 5, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        column_values(
            simhash.find_near_duplicate_texts(table(spark, [])), "component_id"
        )
        == []
    )
