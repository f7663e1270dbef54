"""Exact copies, found in two passes so that a text which occurs once is not shuffled. Built-in functions only.

The first pass adds every text's hash to a counting Bloom filter and keeps the counters that reach two. The second
tests each row against those. A row that misses is certainly unique and passes straight through; the others are
grouped by their SHA-256, which also clears the false alarms.

The filter is a table of blocks. A block has four lanes of fifteen 4-bit counters, and a hash raises one counter in
each lane of one block, so that plain sums build the filter and tasks combine their part before sending it.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from flagfall.llm.tables import (
    LookupTable,
    column,
    evaluate_once,
    deduplicate_by_key,
    store,
    materialize_with_metrics,
    text_or_empty,
    unique_column_name,
)

LANES = 4
COUNTERS_PER_LANE = 15
MAX_COUNTER_VALUE = 15
COUNTER_LOW_BITS_MASK = 0x111111111111111
ROWS_PER_BLOCK = 3
MAX_BROADCAST_BLOCKS = 1 << 22

# Each run of white space other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def mark_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are equal if they are identical once each run of ASCII white space is one space; null counts
    as empty. ``keep_id`` is the smallest id among equal texts. Repeated rows all count and share their result, and a
    null id is kept only in a group without any other. Other columns are ignored, and no rows give none.

    At most ``max_blocks`` blocks of 16 bytes are broadcast. A larger filter is folded to that size, which sends more
    rows through the shuffle and never changes the result.
    """
    hashed = docs.select(
        column(id_column).alias("id"), text_digest(text_column).alias("text_sha256")
    )
    rows, count = materialize_with_metrics(hashed, F.count("*"))
    unique, suspects = split_by_bloom_filter(
        rows, col("text_sha256"), count, max_blocks
    )
    groups = suspects.groupBy("text_sha256").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    alone = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    grouped = LookupTable(groups, col("group_size")).attach(
        suspects, col("text_sha256"), "equals"
    )
    return alone.unionByName(grouped.select("id", "equals.*")).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Exactly one whole row of each group of ``mark_copies``: the smallest id, nulls last.

    Repeated rows and tied ids leave one row too. All columns pass through, whatever their names.
    """
    digest = text_digest(text_column)
    unique, suspects = split_by_bloom_filter(docs, digest, docs.count(), max_blocks)
    return unique.union(
        deduplicate_by_key(
            suspects, digest, column(id_column).isNull(), column(id_column)
        )
    )


def text_digest(text_column: str) -> Column:
    """The SHA-256, in hex, of a text with each run of white space as one space."""
    return sha2(
        regexp_replace(text_or_empty(text_column), IRREGULAR_WHITESPACE_PATTERN, " "),
        256,
    )


def split_by_bloom_filter(
    rows: DataFrame, value: Column, count: int, max_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Of ``count`` rows, those whose value certainly occurs once, and the rest. Neither part is shuffled."""
    hashed, block, repeated = (
        unique_column_name(rows, stem) for stem in ("hash", "block", "repeated")
    )
    probes = rows.withColumn(hashed, evaluate_once(xxhash64(value)))
    own_block = pmod(hashed, lit(1 + count // ROWS_PER_BLOCK))
    own_bits = _counter_bitmask(col(hashed))

    counted = _find_candidate_duplicate_blocks(
        probes.select(own_block.alias("block"), own_bits.alias("bits"))
    )
    folded = counted.groupBy((col("block") % max_blocks).alias(block)).agg(
        bit_or("bits").alias(repeated)
    )
    tested = probes.join(
        broadcast(store(folded)), own_block % max_blocks == col(block), "left"
    )
    is_suspect = coalesce(repeated, lit(0)).bitwiseAND(own_bits) == own_bits
    return tuple(
        tested.filter(test).drop(hashed, block, repeated)
        for test in (~is_suspect, is_suspect)
    )


def _counter_bitmask(hashed: Column) -> Column:
    """The counters that a hash raises: bit ``4 * c + lane`` stands for counter ``c`` of a lane."""
    places = (
        pmod(F.hash(hashed, lit(lane)), lit(COUNTERS_PER_LANE)) * LANES + lane
        for lane in range(LANES)
    )
    return reduce(
        add,
        (call_function("shiftleft", lit(1).cast("long"), place) for place in places),
    )


def _find_candidate_duplicate_blocks(entries: DataFrame) -> DataFrame:
    """The blocks in which some hash could occur twice, with the ``bits`` of their counters that are above one."""

    def lane_of(bits: Column, lane: int) -> Column:
        return shiftright(bits, lane).bitwiseAND(COUNTER_LOW_BITS_MASK)

    def above_one(counters: Column) -> Column:
        return (
            lane_of(counters, 1)
            .bitwiseOR(lane_of(counters, 2))
            .bitwiseOR(lane_of(counters, 3))
        )

    bits = col("bits")
    twice = reduce(
        add,
        (
            shiftleft(above_one(try_sum(lane_of(bits, lane))), lane)
            for lane in range(LANES)
        ),
    )
    # In a fuller block a counter may have overflowed, so each one in use is taken to be above one.
    safe = when(F.count("*") <= MAX_COUNTER_VALUE, twice).otherwise(bit_or(bits))
    blocks = entries.groupBy("block").agg(safe.alias("bits"))
    return blocks.filter(
        reduce(and_, (lane_of(bits, lane) != 0 for lane in range(LANES)))
    )
