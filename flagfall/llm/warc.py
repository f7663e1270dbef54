"""Web archives in the WARC 1.1 format, with parallel writes, a URL index and byte-range reads."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    make_valid_utf8,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
)

from flagfall.llm.capture_index import (
    MAX_UNICODE_CHAR,
    host_key,
    search_index,
    url_key,
    write_index,
)
from flagfall.llm.gzip_members import member_reader, write_members
from flagfall.llm.tables import (
    LookupTable,
    column,
    materialize_with_metrics,
    text_or_empty,
)
from flagfall.llm.tasks import map_rows
from flagfall.sources.filesystem import qualify_path
from flagfall.sources.sinks import is_complete

# WARC format constants.
CRLF = "\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
URI_SAFE_CHARS = "%!#$&'()*+,/:;=?@[]~"

LOCATION_COLUMNS = ("filename", "offset", "length")
CAPTURE_SCHEMA = "url string, page_id long, filename string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary, "
    "record_id string, captured_at string"
)
COALESCED_READ_BYTES = 4 * 1024 * 1024


class WebArchive:
    """WARC files under ``folder/warc`` and their index under ``folder/index``, on a file system shared by all tasks.

    Only files referenced by the index belong to the archive. The archive is committed once the index is complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        block_lines: int = 3000,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> None:
        """Write one record per row, with its UTF-8 HTML as the payload. Raise ``FileExistsError`` if the archive exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is a ``response`` and
        the rest are ``revisit`` records that refer to it. Rows tied for the largest id are all responses, and null ids
        sort lowest. Null HTML becomes an empty payload, and long pages are not truncated. Null URLs are indexed as the
        empty string. Other columns are ignored, and empty input produces an empty archive.
        """
        if is_complete(self.spark, f"{self.folder}/index/shards"):
            raise FileExistsError(f"{self.folder} already holds an archive")
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        folder = f"{self.folder}/warc"
        date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            records = (
                (
                    _build_page_record(page, original, payload, date),
                    (dedup_key, original is None, page["url"], page["page_id"]),
                )
                for page, original, payload, dedup_key in rows
            )
            return write_members(
                folder,
                ".warc.gz",
                records,
                file_bytes,
                lambda name: _build_warcinfo_record(name, date),
            )

        url = make_valid_utf8(column(url_column).cast("string"))
        page = struct(column(id_column).cast("long").alias("page_id"), url.alias("url"))
        payloads = pages.select(
            page.alias("page"),
            text_or_empty(html_column).cast("binary").alias("payload"),
        )
        records_to_write = _with_revisit_targets(payloads, min_revisit_bytes)
        written_records = map_rows(
            records_to_write,
            write_files,
            f"twins binary, whole boolean, {CAPTURE_SCHEMA}",
        )
        captures, count = materialize_with_metrics(written_records, F.count("*"))
        write_index(
            _build_index_lines(captures, f"{capture_time:%Y%m%d%H%M%S}"),
            count,
            f"{self.folder}/index",
            block_lines,
        )

    def find(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Return the distinct captures of the given URLs, ignoring scheme, ``www``, host case and fragment."""
        key = url_key(text_or_empty(url_column))
        return self._captures(urls, key, key)

    def find_domains(
        self, domains: DataFrame, domain_column: str = "domain"
    ) -> DataFrame:
        """Return the distinct captures for the given hosts and all their subdomains."""
        prefixes = array(
            *(
                concat(host_key(text_or_empty(domain_column)), lit(delimiter))
                for delimiter in "),:"
            )
        )
        return self._prefixed(domains.select(explode(prefixes).alias("prefix")))

    def captures(self) -> DataFrame:
        """Return all captures with ``url``, ``page_id``, record location and, for revisits, the ``original`` location."""
        return self._prefixed(self.spark.range(1).select(lit("").alias("prefix")))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given captures, resolving each revisit's ``payload`` from its original record.

        Only the required byte ranges are fetched. A payload that does not match its record's digest raises an error.
        """
        folder = f"{self.folder}/warc"

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            read_member = member_reader(folder)
            load_record = lru_cache(maxsize=4)(
                lambda *location: _parse_record(read_member(*location))
            )
            for url, original, *location in rows:
                fields, payload = load_record(*location)
                original_fields, payload = (
                    load_record(*original.values()) if original else (None, payload)
                )
                digest = _sha1_base32(payload)
                record_id = fields["WARC-Record-ID"]
                if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"the payload of {record_id} in {location[0]} does not match its digest"
                    )
                refers_to = original_fields and _parse_page_id(original_fields)
                record_type = fields["WARC-Type"]
                date = fields["WARC-Date"]
                yield _parse_page_id(
                    fields
                ), url, record_type, refers_to, digest, payload, record_id, date

        # Use a fixed partition count: AQE would size partitions by the small index rows rather than the payloads.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        )
        offset_bucket = expr(f"offset DIV {COALESCED_READ_BYTES}")
        sorted_captures = captures.repartition(
            num_partitions, "filename", offset_bucket
        ).sortWithinPartitions("filename", "offset")
        return map_rows(
            sorted_captures.select("url", "original", *LOCATION_COLUMNS),
            read_records,
            RECORD_SCHEMA,
        )

    def _prefixed(self, prefixes: DataFrame) -> DataFrame:
        return self._captures(
            prefixes, col("prefix"), concat("prefix", lit(MAX_UNICODE_CHAR))
        )

    def _captures(self, queries: DataFrame, low: Column, high: Column) -> DataFrame:
        lines = search_index(
            queries.select(low.alias("low"), high.alias("high")), f"{self.folder}/index"
        )
        schema = f"{CAPTURE_SCHEMA}, original struct<filename: string, offset: long, length: long>"
        return lines.select(inline(array(from_json(split("line", " ", 3)[2], schema))))


def _with_revisit_targets(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page a revisit refers to, and ``twins``, the payload hash (set only for duplicates)."""
    hashed = payloads.withColumn("hash", unhex(sha2("payload", 256)))
    groups = hashed.filter(length("payload") >= min_revisit_bytes).groupBy(
        col("hash").alias("twins")
    )
    duplicates = groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = (
        LookupTable(duplicates, col("copies"))
        .attach_to_few(hashed, col("hash"), "equals")
        .select("*", "equals.*")
    )
    is_revisit = ~col("page.page_id").eqNullSafe(col("original.page_id"))
    return joined.select(
        "page", when(is_revisit, col("original")).alias("original"), "payload", "twins"
    )


def _build_index_lines(captures: DataFrame, timestamp: str) -> DataFrame:
    response_location = F.min(when(col("whole"), struct(*LOCATION_COLUMNS))).alias(
        "original"
    )
    duplicates = (
        captures.filter("twins IS NOT NULL")
        .groupBy("twins")
        .agg(response_location, F.count("*").alias("copies"))
    )
    revisits = LookupTable(duplicates, col("copies")).attach(
        captures.filter("NOT whole"), col("twins"), "equals"
    )
    index_entries = revisits.unionByName(
        captures.filter("whole"), allowMissingColumns=True
    )
    metadata = struct("url", "page_id", *LOCATION_COLUMNS, "equals.original")
    return index_entries.select(
        concat_ws(" ", url_key(col("url")), lit(timestamp), to_json(metadata)).alias(
            "line"
        )
    )


def _build_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    digest = _sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _record(
        fields,
        HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if original else payload),
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: flagfall\r\nformat: WARC File Format 1.1\r\n")


def _record(fields: dict, block: bytes) -> bytes:
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = CRLF.join(["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR])


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP body."""
    header, _, rest = record.partition(HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split(CRLF)[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(HEADER_TERMINATOR)[2]


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_target_uri(page: dict) -> str:
    """Percent-encode the page URL to prevent header injection."""
    return quote(page["url"] or "about:blank", URI_SAFE_CHARS)


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["Page-ID"]) if "Page-ID" in fields else None


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
