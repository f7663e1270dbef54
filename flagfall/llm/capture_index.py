"""A sorted index of archived captures that supports URL lookups by reading only the blocks that can match.

Index lines use the CDXJ format, ``key timestamp {json}``. The sort key reverses the host name, so a domain's captures
are contiguous. Lines are stored in gzip blocks, which are grouped into shards. Each shard has a sparse index with the
key range and location of every block, and a small manifest table lists the key range of every shard.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    split,
    when,
)

from flagfall.llm.gzip_members import member_reader, write_members
from flagfall.llm.tasks import map_rows
from flagfall.sources.sinks import replace_table

MAX_SHARDS = 20_000
LINES_PER_SHARD = 2_000_000
# Longer keys are truncated and suffixed with a hash. The limit exceeds the length of any host name and keeps the
# shard manifest below 60 MB regardless of the URLs.
MAX_KEY_CHARS = 300
MAX_UNICODE_CHAR = "\U0010ffff"
URL_PARTS_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(:[^/?#]*)?([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build the SURT-style sort key for a URL, treating null as an empty URL.

    For example, ``https://www.blog.example.com/a?b#c`` becomes ``com,example,blog)/a?b``.
    """
    port, path_and_query = (
        regexp_extract(_sanitize_utf8(url), URL_PARTS_PATTERN, group)
        for group in (2, 3)
    )
    non_default_port = regexp_replace(port, "^:(80|443)?$", "")
    key = concat(
        host_key(url),
        non_default_port,
        lit(")"),
        regexp_replace(path_and_query, "^/?", "/"),
    )
    escaped = regexp_replace(key, r"[\x00-\x20]", "%20")
    return when(
        length(escaped) > MAX_KEY_CHARS,
        concat(escaped.substr(1, MAX_KEY_CHARS), sha1(escaped)),
    ).otherwise(escaped)


def host_key(url: Column) -> Column:
    """Return a URL's host labels lowercased, reversed and comma-separated, without a leading ``www``."""
    host = regexp_replace(
        lower(regexp_extract(_sanitize_utf8(url), URL_PARTS_PATTERN, 1)),
        r"^www\.|\.$",
        "",
    )
    return array_join(reverse(split(host, r"\.")), ",")


def write_index(
    lines_df: DataFrame, line_count: int, folder: str, lines_per_block: int
) -> None:
    """Sort the index lines in the ``line`` column and write them as shards. A key's captures may span many shards."""
    spark = lines_df.sparkSession
    num_shards = min(
        max(
            math.ceil(line_count / LINES_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_SHARDS,
    )

    def iter_blocks(rows: Iterator[tuple]) -> Iterator[tuple[bytes, tuple]]:
        while block := [line for (line,) in islice(rows, lines_per_block)]:
            yield "".join(f"{line}\n" for line in block).encode(), (
                _parse_line_key(block[0]),
                _parse_line_key(block[-1]),
            )

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if block_index := list(write_members(folder, ".cdxj.gz", iter_blocks(rows))):
            entry = json.dumps(block_index).encode(), (
                block_index[0][0],
                block_index[-1][1],
            )
            yield from write_members(folder, ".blocks.json.gz", [entry])

    sorted_df = lines_df.repartitionByRange(num_shards, "line").sortWithinPartitions(
        "line"
    )
    manifest_df = map_rows(
        sorted_df,
        write_shard,
        "first string, last string, file string, offset long, length long",
    )
    replace_table(manifest_df.repartition(1), f"{folder}/shards")


def search_index(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Return each index line (``line``) whose key falls in any inclusive ``low`` to ``high`` range, exactly once.

    Ranges are first resolved to blocks by binary search over the shard manifest and the block indexes. Each matching
    block is then fetched once and searched, so the reads for a hot key are spread across many tasks.
    """
    spark = ranges_df.sparkSession
    shards = spark.sparkContext.broadcast(
        sorted(map(tuple, spark.read.parquet(f"{folder}/shards").collect()))
    )

    def locate_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        read_member = member_reader(folder)
        load_block_index = lru_cache(maxsize=2)(
            lambda *location: json.loads(read_member(*location))
        )
        for low, high in rows:
            for shard in _find_overlapping_entries(shards.value, low, high):
                yield from (
                    (*block[2:], low, high)
                    for block in _find_overlapping_entries(
                        load_block_index(*shard[2:]), low, high
                    )
                )

    def fetch_matching_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        read_member = member_reader(folder)
        for location, block_ranges in groupby(rows, itemgetter(0, 1, 2)):
            lines, end = read_member(*location).decode().split("\n")[:-1], 0
            keys = list(map(_parse_line_key, lines))
            for *_, low, high in block_ranges:
                start, end = bisect_left(keys, low, end), bisect_right(keys, high, end)
                yield from ((line,) for line in lines[start:end])

    sorted_ranges_df = ranges_df.select("low", "high").distinct().orderBy("low")
    blocks_df = map_rows(
        sorted_ranges_df,
        locate_blocks,
        "file string, offset long, length long, low string, high string",
    )
    partitioned_df = blocks_df.repartition(max(len(shards.value), 1), "file", "offset")
    sorted_blocks_df = partitioned_df.sortWithinPartitions("file", "offset", "low")
    return map_rows(sorted_blocks_df, fetch_matching_lines, "line string")


def _sanitize_utf8(url: Column) -> Column:
    return make_valid_utf8(coalesce(url, lit("")))


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the entries that overlap ``[low, high]``. Entries must be sorted and start with (first key, last key)."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, start, key=itemgetter(0))]
