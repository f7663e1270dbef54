"""Near-duplicate text detection using the Hamming distance between SimHash fingerprints.

When split into ``d + s`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``s`` blocks.
Comparing only fingerprints that match on some ``s`` blocks therefore gives no false negatives (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007).
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.linking import (
    TILE_KEY,
    connected_components,
    link_tile,
    split_into_tiles,
)
from flagfall.llm.tables import (
    LookupTable,
    resample_rows,
    row_key,
    store,
    text_or_empty,
)
from flagfall.llm.tasks import map_rows, with_batch_udf_column

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 60_000


def find_near_duplicate_texts(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Return each input row's id, hex ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and the row with that id is ``kept``. The matching
    options are ``shingle_words`` (default 3) and ``max_distance`` (default 3 bits). Two tuning options do not affect
    the result: ``shared_blocks`` (default 3, giving 20 blocking keys of about 32 bits) and ``slice_rows``, the row
    count at which a hot key is split.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated. Duplicate
    rows get the same result. A row with a null id is matched normally, but is kept only if all ids in its component
    are null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, id_column, text_column, **options).select(
        col("key.id").alias(id_column),
        lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        col("first.id").alias("component_id"),
        "group_size",
        col("first.id").eqNullSafe(col("key.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component from ``find_near_duplicate_texts``.

    Exactly one row is kept, even with duplicate rows or ids. All columns are preserved regardless of name.
    """
    duplicates = _assign_components(docs, id_column, text_column, **options).filter(
        "group_size > 1"
    )
    keep_flag = (col("key") == col("first")).cast("long")
    counts = duplicates.groupBy("key").agg(
        count("*").alias("now"), F.max(keep_flag).alias("wanted")
    )
    return resample_rows(
        docs,
        row_key(id_column, text_or_empty(text_column)),
        counts.filter("wanted <> now"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    num_blocks = max_distance + shared_blocks
    if max_distance < 0 or shared_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"cannot cut {FINGERPRINT_BITS} bits into {max_distance} + {shared_blocks} blocks"
        )
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(blocks, shared_blocks)
    ]


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shared_blocks: int, slice_rows: int
) -> DataFrame:
    """Return edges (``node``, ``root``) between the distinct fingerprints in ``node``.

    The edges form the same connected components as linking every pair within ``max_distance``.
    """
    masks = build_block_masks(max_distance, shared_blocks)
    blocking_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks
    ]
    members = nodes.select(
        explode(array(*blocking_keys)).alias("group"),
        "node",
        lit(True).alias("resident"),
    )
    node_lists = (
        collect_list(when(col("leading") == is_leading, col("node")))
        for is_leading in (True, False)
    )
    tiles = (
        split_into_tiles(members, slice_rows)
        .groupBy(*TILE_KEY)
        .agg(*node_lists)
        .drop("group")
    )

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_slice, second_slice, leading_nodes, other_nodes in rows:
            fingerprints = np.array(leading_nodes + other_nodes, np.int64)
            roots = _find_component_roots(
                fingerprints.view(np.uint64),
                len(leading_nodes),
                first_slice == second_slice,
                max_distance,
            )
            yield from (
                (node, root)
                for node, root in zip(
                    fingerprints.tolist(), fingerprints[roots].tolist()
                )
                if node != root
            )

    return map_rows(
        tiles.toDF(*TILE_KEY[1:], "leading", "others"),
        verify_candidates,
        "node long, root long",
    )


def _find_component_roots(
    fingerprints: np.ndarray,
    num_leading: int,
    compare_within_leading: bool,
    max_distance: int,
) -> np.ndarray:
    def is_within_distance(left: slice, right: slice) -> np.ndarray:
        return (
            np.bitwise_count(fingerprints[left, None] ^ fingerprints[right])
            <= max_distance
        )

    return link_tile(
        np.ones(len(fingerprints), np.int64),
        num_leading,
        compare_within_leading,
        is_within_distance,
    )[0]


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int = 3,
    max_distance: int = 3,
    shared_blocks: int = 3,
    slice_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``key`` and fingerprint (``node``), with its component's ``first`` key and ``group_size``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    text = text_or_empty(text_column)
    keyed = docs.select(
        row_key(id_column, text).alias("key"), text.cast("binary").alias("node")
    )
    fingerprints = store(
        with_batch_udf_column(
            keyed, "node", "long", lambda: compute_fingerprints, col("node")
        )
    )
    sort_key = struct(isnull("key.id").alias("unnamed"), "key")
    nodes = store(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("order"), count("*").alias("copies")
        )
    )

    roots = connected_components(
        link_fingerprints(nodes, max_distance, shared_blocks, slice_rows)
    )
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("order")["key"].alias("first"),
        F.sum("copies").alias("size"),
        count("*").alias("nodes"),
    )
    members = LookupTable(components.filter("size > 1"), col("nodes")).attach(
        nodes_with_roots, col("root"), "near"
    )
    duplicate_nodes = members.filter("near IS NOT NULL").select(
        "node", "copies", "near.first", "near.size"
    )
    joined = LookupTable(duplicate_nodes, col("copies")).attach(
        fingerprints, col("node"), "near"
    )
    canonical_key = coalesce("near.first", "key")
    group_size = coalesce("near.size", lit(1))
    return joined.select(
        "key", "node", canonical_key.alias("first"), group_size.alias("group_size")
    )
