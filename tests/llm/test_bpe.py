"""Tests for prefix-table BPE: parity with tiktoken, lossless round trips, and incremental appends and edits."""

import hashlib
import os
import random
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flagfall.llm import bpe, queries
from tests.compare import column_values, to_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　 'aeé1.、語😀\0",
    "  ",
    "'ll",
    "'s",
    "the",
    " an",
    "ing",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def encoder(ranks) -> bpe.PrefixEncoder:
    return bpe.PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def merged(ranks):
    return make_reference_encoder(ranks)


def make_reference_encoder(ranks: bpe.Ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(text=texts | st.text(st.characters(exclude_categories=["Cs"])))
def test_token_ids_match_tiktoken(encoder, merged, text):
    assert (
        list(encoder.encode(text.encode()))
        == list(encoder.read_back(encoder.table(text.encode())))
        == merged(text)
    )


def test_letter_and_digit_classification_matches_tiktoken():
    """The vocabulary pairs ``a`` and ``1`` with every byte, so the token IDs reveal where the pre-tokenizer splits."""
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    text = " ".join(f"a{character} 1{character}" for character in characters)
    assert bpe.PrefixEncoder(ranks).encode(text.encode()) == array(
        "i", make_reference_encoder(ranks)(text)
    )


@pytest.mark.parametrize("seed", range(20))
def test_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(60)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(multibyte_tokens), len(multibyte_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = bpe.PrefixEncoder(ranks)
    reference_encode = make_reference_encoder(ranks)
    prefix_table, text = [], ""
    for letter in rng.choices("aaabbbccc ", k=300):
        text += letter
        prefix_table = list(encoder.revise(prefix_table, text.encode()))
        assert list(encoder.read_back(prefix_table)) == reference_encode(text)


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(head=texts, old=texts, new=texts, tail=texts)
def test_incremental_update_matches_full_rebuild(encoder, head, old, new, tail):
    before, after = (f"{head}{middle}{tail}".encode() for middle in (old, new))
    assert encoder.revise(list(encoder.table(before)), after) == encoder.table(after)


def test_edit_or_append_recomputes_only_nearby_entries(encoder, monkeypatch):
    text = (generate_text(1, 2_000) + " " + "ab" * 3_000).encode()
    prefix_table = list(encoder.table(text))
    recomputed_counts = []
    original_extend = encoder._extend

    def extend_spy(existing_entries, piece):
        recomputed_counts.append(len(piece) - len(existing_entries))
        return original_extend(existing_entries, piece)

    monkeypatch.setattr(encoder, "_extend", extend_spy)
    encoder.revise(prefix_table, text.replace(b".\n", b"!", 1))
    encoder.revise(prefix_table, text + b"abc")
    assert sum(recomputed_counts) < 60


def test_caches_reset_when_full(ranks, merged, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 20)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 20)
    encoder = bpe.PrefixEncoder(ranks)
    assert list(encoder.encode(generate_text(2).encode())) == merged(generate_text(2))
    assert max(map(len, (encoder.words, encoder.prefixes, encoder.fits))) <= 20


def test_edge_case_rows_round_trip(spark, ranks, merged):
    rows = [
        (1, None),
        (2, ""),
        (None, "x" * 30_000),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(3, 100_000)),
        (5, " \n "),
    ]
    docs = add_conflicting_columns(table(spark, rows), "token_ids", "decoded")

    result = bpe.decode(bpe.encode(docs, ranks), ranks)

    assert result.columns == docs.columns
    expected = [
        (doc_id, merged(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_rows(result.select("doc_id", "token_ids", "decoded")) == expected
    assert to_rows(bpe.encode_and_decode(docs, ranks)) == to_rows(result)
    assert to_rows(bpe.decode(bpe.encode(table(spark, []), ranks), ranks)) == []


def test_invalid_utf8_round_trips(spark, ranks):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"ok \xff\xc3 end").cast("string").alias("text"))
    assert column_values(
        bpe.decode(bpe.encode(docs, ranks), ranks).select("decoded"), "decoded"
    ) == [b"ok \xff\xc3 end"]


def test_unknown_ids_decode_to_null(spark, ranks):
    token_ids = table(
        spark,
        zip([[ranks[b"a"]], [-1], [1, 10**6], [None], None, [ranks[b"b"]]]),
        "token_ids array<int>",
    )
    assert column_values(bpe.decode(token_ids.coalesce(1), ranks), "decoded") == [
        b"a",
        None,
        None,
        None,
        b"",
        b"b",
    ]


def test_updates_stored_prefix_tables_when_text_changes(spark, ranks, merged):
    rows = [
        ("the qui", "the quick fox"),
        (generate_text(4), generate_text(4).replace(",", ";", 1)),
        (None, "new"),
        ("gone", None),
    ]
    stored = bpe.with_prefix_tables(
        table(spark, rows, "earlier string, text string"), ranks, "earlier"
    )
    updated = bpe.with_ids_from_prefix_tables(bpe.revise(stored, ranks), ranks)
    assert column_values(updated, "token_ids") == [
        merged(text or "") for _, text in rows
    ]


def test_query_digests_match_tiktoken(spark, sample_dir, merged):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = to_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids := merged(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in docs
    ]
    assert to_rows(queries.token_round_trip(spark, sample_dir)) == expected
