"""Weighted source mixing that keeps target proportions overall and in any slot range. Uses only built-in functions.

Each source's documents are reshuffled every epoch, concatenated up to the source's target word count and split into
fixed-size blocks. Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the
``i``-th van der Corput point, and a source's ``k``-th slot gets its ``k``-th block. The sequence has low discrepancy,
so after ``n`` slots every source is within about ``log n`` blocks of its target share.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    conv,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from flagfall.llm.tables import (
    LookupTable,
    column,
    lookup,
    resample_rows,
    row_key,
    materialize_with_metrics,
    text_or_empty,
    unique_column_name,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Map each source to its weight. Unlisted and null sources get ``default``."""
    weight_map = create_map(
        *map(
            lit,
            chain.from_iterable(
                (name, float(value)) for name, value in weights.items()
            ),
        )
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    weight_index = (row_number().over(_source_order_window()) - 1) % len(weights)
    return get(lit([float(weight) for weight in weights]), weight_index)


class SourceMixture:
    """A weighted training mixture of documents, with sizes measured in words.

    ``weight`` is an expression over ``source`` and ``source_size``. A budget of ``volume`` times the total word count
    is allocated by weight. Each target is capped at ``max_passes`` times its source's size, and the excess is
    redistributed by weight. Targets are met to the nearest word. The result is deterministic for the same rows and
    seed, regardless of partitioning.

    Texts are counted without truncation. Null, empty and blank texts have size 0 and are never sampled. Null is
    treated as a regular source, and a null or negative weight counts as 0. Duplicate rows and rows with null or
    duplicate ids are separate documents. Other columns are ignored, and empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        *,
        volume: float = 1.0,
        max_passes: float = 2.0,
        block_words: int = 2048,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if volume < 0 or max_passes <= 0 or block_words < 1:
            raise ValueError(
                "volume must not be negative, and max_passes and block_words must be positive"
            )
        self._docs = docs
        self._id_column = id_column
        self._block_words = block_words
        self._seed = seed
        self._text = text_or_empty(text_column)
        self._source = column(source_column).cast("string").alias("source")
        self._key = row_key(id_column, self._text, column(source_column))
        doc_sizes = docs.select(
            monotonically_increasing_id().alias("row"),
            self._key.alias("key"),
            self._source,
            regexp_count(self._text, lit(WORD_PATTERN)).cast("long").alias("size"),
        )
        self._sizes, self._rows = materialize_with_metrics(doc_sizes, count("*"))
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = lookup(
            _with_blocks(
                _with_targets(source_sizes, weight, volume, max_passes), block_words
            )
        )

    def targets(self) -> DataFrame:
        """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and number of ``blocks``."""
        return self._sources.select(
            "source", "source_size", "weight", "target", "blocks"
        )

    def schedule(self) -> DataFrame:
        """Return the document spans to read, each starting at ``first_word`` with length ``words``.

        Sort by ``slot`` and ``offset`` for the read order. A slot holds one ``block`` of one ``source``, and only a
        source's last block can be partial. ``epoch`` is the zero-based pass over the source. Slot numbers have gaps.
        """
        spans = self._spans().withColumn(self._id_column, col("key.id"))
        span_columns = column(self._id_column), "epoch", "first_word", "words"
        return spans.select("slot", "offset", "source", "block", *span_columns)

    def usage(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled_words = self._spans().groupBy("row").agg(F.sum("words").alias("taken"))
        usage_df = (
            self._with_source().join(sampled_words, "row", "left").fillna({"taken": 0})
        )
        return usage_df.select(
            col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it is sampled.

        The document at a source's cutoff is included if at least half of it is sampled. Every other document's count
        follows from that cutoff, so the texts are joined against only one row per source.
        """
        cutoffs = LookupTable(self._ends())
        cutoff_column = unique_column_name(self._docs, "ending")
        cutoff_rows = cutoffs.attach(self._sizes, struct("source"), "ending").filter(
            "key = ending.key"
        )
        counts = cutoff_rows.groupBy("key", "ending.epoch", "ending.copies").agg(
            count("*").alias("now")
        )
        cutoff = col(cutoff_column)
        sort_key = struct(
            self._lot(cutoff["epoch"], self._key).alias("lot"), self._key.alias("key")
        )
        num_passes = cutoff["epoch"] + (
            sort_key < struct(cutoff["lot"].alias("lot"), cutoff["key"].alias("key"))
        ).cast("long")
        num_copies = when(
            cutoff.isNotNull() & self._text.rlike(WORD_PATTERN), num_passes
        ).otherwise(0)
        docs = cutoffs.attach(self._docs, struct(self._source), cutoff_column)
        return resample_rows(
            docs,
            self._key,
            counts.selectExpr("*", "now * epoch + copies AS wanted"),
            num_copies,
        ).drop(cutoff_column)

    def _ends(self) -> DataFrame:
        """Return each source's cutoff (``epoch``, ``lot``, ``key``) and how many ``copies`` of that row fit."""
        copies = (
            F.round((col("quota") - col("start")) / col("size"))
            .cast("long")
            .alias("copies")
        )
        cutoff = F.max(struct("epoch", "lot", "key", copies)).alias("ending")
        return (
            self._spans()
            .groupBy(struct("source").alias("origin"))
            .agg(cutoff)
            .select("origin", "ending.*")
        )

    def _lot(self, epoch: Column, key: Column) -> Column:
        """Return the seeded hash that orders a source's documents within an epoch."""
        return xxhash64(lit(self._seed), epoch, key)

    def _with_source(self) -> DataFrame:
        sources = self._sources.withColumnRenamed("source", "name")
        return self._sizes.join(sources, col("source").eqNullSafe(col("name")))

    def _spans(self) -> DataFrame:
        return self._blocks().join(self._slots(), ["first_point", "block"])

    def _blocks(self) -> DataFrame:
        """Return the document spans in each block. Sources are keyed by ``first_point``, which is never null."""
        epochs = sequence(lit(0), expr("(quota - 1) DIV source_size"))
        doc_epochs = (
            self._with_source()
            .filter("size > 0 AND quota > 0")
            .withColumn("epoch", explode(epochs))
        )
        shuffled = doc_epochs.withColumn("lot", self._lot(col("epoch"), col("key")))
        bucket = shiftright("lot", 63 - self._rows.bit_length() // 2)
        with_offsets = _with_exclusive_prefix_sum(
            shuffled,
            ["first_point", "epoch"],
            bucket,
            ["lot", "key", "row"],
            col("size"),
        )
        start = col("epoch") * col("source_size") + col("before")
        block_size = self._block_words
        spans = with_offsets.withColumns(
            {"start": start, "stop": least(start + col("size"), "quota")}
        )
        blocks = explode(
            expr(f"sequence(start DIV {block_size}, (stop - 1) DIV {block_size})")
        )
        span_start = greatest("start", col("block") * block_size)
        word_count = least("stop", (col("block") + 1) * block_size) - span_start
        block_spans = spans.filter("start < stop").withColumn("block", blocks)
        return block_spans.withColumns(
            {
                "offset": span_start % block_size,
                "first_word": span_start - col("start"),
                "words": word_count,
            }
        )

    def _slots(self) -> DataFrame:
        """Assign each slot to a source, with its rank among that source's slots as ``block``.

        Scaled by ``2 ** num_bits``, the first ``2 ** num_bits`` points are a permutation of the integers below that
        bound, so each source gets exactly one slot per block. Points beyond the last source are skipped.
        """
        num_blocks, num_sources = self._sources.select(
            coalesce(F.sum("blocks"), lit(0)), count("*")
        ).first()
        num_bits = max(num_blocks - 1, 1).bit_length()
        bin_width = max(math.ceil(num_blocks / max(num_sources, 1)), 1)
        point = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
        points = self._docs.sparkSession.range(2**num_bits).select(
            col("id").alias("slot"), point.alias("point")
        )
        source_ranges = self._sources.filter("blocks > 0").selectExpr(
            "first_point",
            "first_point + blocks AS next_point",
            f"explode(sequence(first_point DIV {bin_width}, (first_point + blocks - 1) DIV {bin_width})) AS cell",
        )
        candidates = points.withColumn("cell", expr(f"point DIV {bin_width}")).join(
            lookup(source_ranges), "cell"
        )
        slots = candidates.filter("first_point <= point AND point < next_point")
        ranked = _with_exclusive_prefix_sum(
            slots, ["first_point"], shiftright("slot", num_bits // 2), ["slot"], lit(1)
        )
        return ranked.selectExpr("first_point", "before AS block", "slot")


def _source_order_window():
    return Window.orderBy(asc_nulls_last("source"))


def _with_targets(
    sources: DataFrame, weight: Column, volume: float, max_passes: float
) -> DataFrame:
    """Allocate targets by water-filling: each is the source's weight times a common level, capped at its limit.

    Sources saturate in order of limit / weight. Assuming that the first ``k`` are saturated gives a lower bound on
    the level that is exact for the correct ``k``, so the level is the maximum over all ``k``.
    """
    weighted = sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    ).withColumn(
        "limit",
        when(col("weight") > 0, col("source_size") * float(max_passes)).otherwise(0.0),
    )
    saturation_window = Window.orderBy(try_divide("limit", "weight"), "source")
    global_window = Window.partitionBy()
    saturated_words = F.sum("limit").over(saturation_window) - col("limit")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(try_divide("limit", "weight").desc(), desc("source"))
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * volume - saturated_words
    )
    levels = weighted.withColumn("level", try_divide(remaining_words, remaining_weight))
    return levels.withColumn(
        "target", least("limit", col("weight") * F.max("level").over(global_window))
    )


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word quota, its block count and the total block count of the preceding sources."""
    return (
        sources.withColumn(
            "quota", least(F.round("target").cast("long"), floor("limit"))
        )
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn(
            "first_point", F.sum("blocks").over(_source_order_window()) - col("blocks")
        )
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    group_columns: list[str],
    bucket: Column,
    order_columns: list[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum within each group, without sorting a whole group in one task.

    ``bucket`` must be non-decreasing in the sort order. Rows are sorted per bucket, and only bucket totals per group.
    """
    df = df.withColumn("bucket", bucket)
    bucket_keys = [*group_columns, "bucket"]
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_columns).orderBy("bucket")
    ) - col("total")
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("total"))
        .select(*bucket_keys, bucket_offset.alias("before"))
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(lookup(offsets), bucket_keys).withColumn(
        "before", col("before") + F.sum(value).over(running_window) - value
    )
