"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself. So exactly
one of the tokens that end a prefix is compatible with the last token of the preceding prefix. A *prefix table* stores
that token for every byte of a text. Token IDs are recovered by backtracking through the table, appending text only
adds entries, and an edit changes only nearby entries.

Texts are pre-tokenized into pieces by ``SPLIT_PATTERN``, and tokens never cross piece boundaries. There are no
special tokens. All transformations are row-wise and need no shuffle: texts are never truncated, nulls are treated as
empty, duplicate rows and other columns are preserved, and an existing output column is replaced.
"""

import base64
import re
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, pairwise, repeat
from operator import add
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from flagfall.llm.tables import column, text_or_empty, unique_column_name
from flagfall.llm.tasks import with_batch_udf_column

Ranks = dict[bytes, int]

# The pre-tokenization pattern used to train GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. Pre-tokenization treats them as symbols to match tiktoken.
NEWER_UNICODE_PATTERN = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U00016FF4-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)
# A space followed by a byte that cannot start a whitespace character always begins a piece, regardless of context.
WORD_START_PATTERN = re.compile(rb" (?=[^\x00-\x20\xc2\xe1-\xe3])")
# Fast path that bypasses SPLIT_PATTERN: most words are ASCII letters with an optional trailing period or comma.
ASCII_WORD_PATTERN = re.compile(rb"( [A-Za-z]+)([.,])?")

PAIR_BYTES = 2 * array("i").itemsize
# Per-task cache limits, about 120 MB in total. Evicted words are cheap to rebuild from their cached prefixes.
MAX_REMEMBERED = 650_000
MAX_REMEMBERED_WORDS = 170_000
MAX_CACHE_KEY_BYTES = 64
UNRANKED = 2**30 - 1
TAIL_BYTES = 4


def read_ranks(path: str) -> Ranks:
    """Load a vocabulary from a local file with one base64-encoded token and its rank (also its ID) per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, text_column: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with each text's token IDs."""
    return _with_token_ids(
        docs,
        output,
        ranks,
        PrefixEncoder.encode,
        text_or_empty(text_column).cast("binary"),
    )


def decode(
    docs: DataFrame,
    ranks: Ranks,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode token IDs into a binary column. A null list yields empty bytes; a null or unknown ID yields null."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return with_batch_udf_column(
        docs,
        output,
        "binary",
        lambda: _make_batch_decoder(broadcast_ranks.value),
        _token_ids_or_empty(ids_column),
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` like ``encode`` followed by ``decode``, but in a single Python worker."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    struct_column = unique_column_name(docs, "both")

    def make_batch_function():
        encode_batch = _make_batch_encoder(PrefixEncoder(broadcast_ranks.value).encode)
        decode_batch = _make_batch_decoder(broadcast_ranks.value)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["token_ids", "decoded"]
            )

        return round_trip

    text = text_or_empty(text_column).cast("binary")
    encoded_docs = with_batch_udf_column(
        docs,
        struct_column,
        "struct<token_ids: array<int>, decoded: binary>",
        make_batch_function,
        text,
    )
    return encoded_docs.withColumns(
        {name: col(struct_column)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_column)


def with_prefix_tables(
    docs: DataFrame,
    ranks: Ranks,
    text_column: str = "text",
    output: str = "last_tokens",
) -> DataFrame:
    """Add a column with each text's prefix table. Store it with texts that may change, for use by ``revise``."""
    return _with_token_ids(
        docs,
        output,
        ranks,
        PrefixEncoder.table,
        text_or_empty(text_column).cast("binary"),
    )


def revise(
    docs: DataFrame,
    ranks: Ranks,
    text_column: str = "text",
    table_column: str = "last_tokens",
) -> DataFrame:
    """Incrementally update prefix tables to match the current texts after an append or edit.

    Entries are recomputed only from the first changed piece to the first word after the last change. A null table
    means the previous text was empty.
    """
    inputs = _token_ids_or_empty(table_column), text_or_empty(text_column).cast(
        "binary"
    )
    return _with_token_ids(docs, table_column, ranks, PrefixEncoder.revise, *inputs)


def with_ids_from_prefix_tables(
    docs: DataFrame,
    ranks: Ranks,
    table_column: str = "last_tokens",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token IDs recovered from each prefix table."""
    return _with_token_ids(
        docs, output, ranks, PrefixEncoder.read_back, _token_ids_or_empty(table_column)
    )


def _token_ids_or_empty(name: str) -> Column:
    return coalesce(column(name), F.array()).cast("array<int>")


def _with_token_ids(
    docs: DataFrame, output: str, ranks: Ranks, method: Callable, *inputs: Column
) -> DataFrame:
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return with_batch_udf_column(
        docs,
        output,
        "array<int>",
        lambda: _make_batch_encoder(
            partial(method, PrefixEncoder(broadcast_ranks.value))
        ),
        *inputs,
    )


def _make_batch_encoder(
    encode_row: Callable[..., array],
) -> Callable[..., pa.ListArray]:
    def encode_batch(*columns: pa.Array) -> pa.ListArray:
        id_lists = list(map(encode_row, *(values.to_pylist() for values in columns)))
        offsets = pa.array(accumulate(map(len, id_lists), initial=0), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(id_lists), np.int32)
        )

    return encode_batch


def _make_batch_decoder(ranks: Ranks) -> Callable[[pa.ListArray], pa.Array]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens.take(in_range_ids)), b""
        )

    return decode_batch


class _BoundedCache(dict):
    """A memoization cache that skips long keys and is cleared when it reaches capacity."""

    def __init__(self, function: Callable, capacity: int):
        self.function, self.capacity = function, capacity

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.capacity:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_BYTES:
            self[key] = value
        return value


class PrefixEncoder:
    """A per-task BPE encoder that holds the vocabulary and caches words, prefixes and token pairs.

    IDs are stored as packed bytes, which are compact and fast to concatenate. Words share prefixes, so a new word
    usually needs only one additional cache entry.
    """

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ids = {
            token: array("i", [rank]).tobytes() for token, rank in ranks.items()
        }
        self.longest_by_tail = {
            token[-TAIL_BYTES:]: len(token) for token in sorted(ranks, key=len)
        }
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.fits = _BoundedCache(self._encodes_itself, MAX_REMEMBERED)
        self.prefixes = _BoundedCache(self._encode_prefix, MAX_REMEMBERED)
        self.words = _BoundedCache(self._encode_word, MAX_REMEMBERED_WORDS)

    def encode(self, text: bytes) -> array:
        first, *rest = WORD_START_PATTERN.split(text)
        return array(
            "i",
            b"".join(
                [self._encode_word(first, b""), *map(self.words.__getitem__, rest)]
            ),
        )

    def table(self, text: bytes) -> array:
        table = array("i")
        for piece in self._pieces(text):
            table += self._extend([], piece)
        return table

    def read_back(self, table: Sequence[int]) -> array:
        ids, end = array("i"), len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        ids.reverse()
        return ids

    def revise(self, table: list[int], text: bytes) -> array:
        old_text = b"".join(map(self.tokens.__getitem__, self.read_back(table)))
        common_prefix_len = len(commonprefix([old_text, text]))
        common_suffix_len = len(
            commonprefix(
                [old_text[common_prefix_len:][::-1], text[common_prefix_len:][::-1]]
            )
        )
        start = max(text.rfind(b" ", 0, max(common_prefix_len - 1, 0)), 0)
        while start and not WORD_START_PATTERN.match(text, start):
            start = max(text.rfind(b" ", 0, start), 0)
        next_word = WORD_START_PATTERN.search(text, len(text) - common_suffix_len)
        end = next_word.start() if next_word else len(text)
        old_end = end + len(old_text) - len(text)

        old_piece_ends = dict(
            pairwise(
                accumulate(
                    map(len, self._pieces(old_text[start:old_end])), initial=start
                )
            )
        )
        updated_table = table[:start]
        for piece in self._pieces(text[start:end]):
            offset = len(updated_table)
            # Do not reuse a piece's final entry: it may be a whole-piece token that BPE merges cannot produce.
            reusable_end = min(
                common_prefix_len,
                old_piece_ends.get(offset, offset + 1) - 1,
                offset + len(piece),
            )
            updated_table += self._extend(table[offset:reusable_end], piece)
        return array("i", updated_table + table[old_end:])

    def _pieces(self, text: bytes) -> Sequence[bytes]:
        if ascii_match := ASCII_WORD_PATTERN.fullmatch(text):
            return ascii_match.groups()[: ascii_match.lastindex]
        decoded = text.decode("utf-8", "surrogateescape")
        masked, replacement_count = NEWER_UNICODE_PATTERN.subn("\ufffd", decoded)
        pieces = self.pattern.findall(masked)
        if replacement_count:
            pieces = [
                decoded[start:end]
                for start, end in pairwise(accumulate(map(len, pieces), initial=0))
            ]
        return [piece.encode("utf-8", "surrogateescape") for piece in pieces]

    def _extend(self, partial_table: list[int], piece: bytes) -> array:
        """Return the last token of each prefix of a piece of any length, reusing the entries in ``partial_table``."""
        last_ids = [b"", *(self.ids[self.tokens[rank]] for rank in partial_table)]
        for end in range(len(last_ids), len(piece) + 1):
            max_token_len = self.longest_by_tail.get(
                piece[max(end - TAIL_BYTES, 0) : end], TAIL_BYTES - 1
            )
            for start in range(max(end - max_token_len, 0), end):
                if (token_id := self.ids.get(piece[start:end])) and self.fits[
                    last_ids[start] + token_id
                ]:
                    last_ids.append(token_id)
                    break
        last_ids[-1] = self.ids.get(piece, last_ids[-1])
        return array("i", b"".join(last_ids))

    def _encode_prefix(self, data: bytes) -> bytes:
        """Encode a prefix by appending the compatible token to a shorter cached one, as in one step of ``_extend``."""
        for start in range(
            -self.longest_by_tail.get(data[-TAIL_BYTES:], TAIL_BYTES - 1), 0
        ):
            if token_id := self.ids.get(data[start:]):
                ids = self.prefixes[data[:start]] + token_id
                if self.fits[ids[-PAIR_BYTES:]]:
                    return ids
        return b""

    def _encode_word(self, word: bytes, leading_space: bytes = b" ") -> bytes:
        ids = []
        for piece in self._pieces(leading_space + word):
            if len(piece) <= MAX_CACHE_KEY_BYTES:
                ids.append(self.ids.get(piece) or self.prefixes[piece])
            else:
                ids.append(self.read_back(self._extend([], piece)))
        return b"".join(ids)

    def _encodes_itself(self, ids: bytes) -> bool:
        """Check whether BPE merges (lowest rank first, then leftmost) reproduce one or two tokens from their bytes."""
        tokens = [self.tokens[rank] for rank in array("i", ids)]
        get_rank = self.ranks.get
        parts = [token[i : i + 1] for token in tokens for i in range(len(token))]
        pair_ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(UNRANKED)),
            UNRANKED,
        ]
        while (min_rank := min(pair_ranks)) < UNRANKED:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i + 1 < len(parts):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], UNRANKED)
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], UNRANKED)
        return parts == tokens
