"""Bloom filter for pruning most rows of a large table before a shuffle join with a much smaller one."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flagfall.workspace import materialize

# Maximum number of 64-bit words in the filter. Bounds the broadcast size and is enough for about 30 million keys.
NUM_WORDS = 1 << 22
BITS_PER_KEY = 4


def with_bloom_match_flag(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, true for every row with a null-safe key match in ``build_df`` and for a few false positives.

    Uses a blocked Bloom filter: each key sets a few bits in one word. Excess keys only raise the false positive rate.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(NUM_WORDS))
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_df = materialize(
        build_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("set_bits"))
    )
    joined = probe_df.join(broadcast(bloom_df), word_index == col("word"), "left")
    return joined.withColumn(
        "may_match", col("set_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("word", "set_bits")
