"""Write pages to WARC archives and read archives back as complete transactions.

A crawler stores one fetch as several records: the request, the response and metadata. They
reference each other through ``WARC-Concurrent-To``, in either direction, and may be in different
files. Files are therefore parsed in parallel, and a join reassembles each capture.
"""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.binary_files import read_file_chunks, reassemble_files, write_files
from deskwatch.llm.corpus import find_duplicates_by_digest
from deskwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    as_columns,
    map_batches,
    map_partitions,
)
from deskwatch.llm.text import to_utf8_bytes
from deskwatch.llm.warc_format import Record, format_record, parse_records
from deskwatch.operators.joins import repartition_for_skew_join
from deskwatch.operators.salting import salted_join
from deskwatch.sources.files import Location
from deskwatch.sources.scratch import materialize, scratch_scope

PAGE_ID_FIELD = "page-id"

# Response records hold the fetched content; auxiliary records describe the fetch.
_RESPONSE_RECORD_TYPES = ["response", "revisit", "resource"]
_AUXILIARY_RECORD_TYPES = ["request", "metadata"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")
_BATCHES_PER_FILE = 32
_RECORD_SEPARATOR = "\nWARC/"
_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, http_status int, http_head string, "
    "fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Atomically write gzipped archives to ``folder``, with one transaction per page.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` stores the payload
    and the others become revisit records. A null ``url`` becomes ``about:blank``, and spaces and
    control characters in URLs are escaped. Record ids are derived from row content, so duplicate
    rows produce identical records, which ``assemble_captures`` deduplicates. Rows with a null id
    are dropped, and other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    df = df.dropna(subset="page_id").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize_batch = partial(_serialize_pages, date=date, level=compression_level)
    with scratch_scope():
        revisits = _find_revisits(df.filter(F.length("payload") >= min_revisit_bytes))
        with_originals = df.join(revisits, ["page_id", "digest"], "left")
        gzip_members = map_batches(
            with_originals.select("page_id", "url", "payload", "original"),
            serialize_batch,
            "content binary",
        )
        folder.publish(
            lambda path: write_files(
                gzip_members, Location(folder.spark, path), "\0", _BATCHES_PER_FILE
            )
        )


def read_records(folder: Location, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives in ``folder`` into one row per record.

    Corrupt archives raise an error. Archives named ``*.gz`` are streamed, so they can be any size;
    others are read into memory whole. If ``payloads`` is false, rows include only the size and SHA-1
    of each payload as read.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for record in _iter_records(batches):
            records.append(record if payloads else record._replace(payload=None))
            buffered_bytes += record.payload_bytes + 500
            if buffered_bytes >= BATCH_BYTES:
                yield as_columns(records, Record._fields)
                records, buffered_bytes = [], 0
        yield as_columns(records, Record._fields)

    return map_partitions(
        read_file_chunks(folder, _RECORD_SEPARATOR), parse_partition, _RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    A request or metadata record is linked to the response that it references or that references it,
    falling back to a response that references the same record. Ties are broken by the smallest id.
    An unmatched record still forms a capture, with a null response. Records are deduplicated by id,
    and those that are not part of a fetch, such as ``warcinfo``, are dropped.
    """
    records = materialize(records)
    record_struct = F.struct(*records.columns).alias("record")
    response_records = records.filter(F.col("record_type").isin(_RESPONSE_RECORD_TYPES))
    auxiliary_records = records.filter(
        F.col("record_type").isin(_AUXILIARY_RECORD_TYPES)
    )

    related_ids = F.posexplode(
        F.array_prepend("concurrent_to", F.col("record_id"))
    ).alias("place", "name")
    hops = F.sign("place").alias("hops")
    nearest_response = F.min(
        F.struct(hops, F.col("record_id").alias("capture_id"))
    ).alias("claim")
    response_lookup = (
        response_records.select("record_id", related_ids)
        .groupBy("name")
        .agg(nearest_response)
    )
    nearest_capture = F.min(
        F.struct(F.sign("place") + F.col("claim.hops"), "claim.capture_id")
    )
    links = auxiliary_records.select("record_id", related_ids).join(
        repartition_for_skew_join(response_lookup), "name"
    )
    links = links.groupBy("record_id").agg(
        nearest_capture["capture_id"].alias("linked")
    )

    capture_id = F.coalesce("linked", F.get("concurrent_to", 0), "record_id").alias(
        "capture_id"
    )
    auxiliary_by_capture = (
        auxiliary_records.dropDuplicates(["record_id"])
        .join(links, "record_id", "left")
        .groupBy(capture_id)
        .agg(
            F.array_sort(F.collect_list(record_struct), _compare_record_ids).alias(
                "listed"
            )
        )
    )
    responses = response_records.dropDuplicates(["record_id"]).select(
        "record_id", record_struct
    )
    captures = responses.toDF("capture_id", "response").join(
        auxiliary_by_capture, "capture_id", "full"
    )

    def filter_by_type(record_type: str) -> Column:
        return F.coalesce(
            F.filter("listed", lambda one: one["record_type"] == record_type), F.array()
        )

    return captures.select(
        "capture_id",
        "response",
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture that stores each row's payload.

    For a revisit, this is the referenced capture, or null if it is missing from ``captures``. For
    any other capture, it is the capture itself.
    """
    captures = materialize(captures)
    original_id = F.coalesce("response.refers_to", "capture_id").alias("holder")
    originals = captures.select("capture_id", F.struct("*")).toDF("holder", "original")
    revisit_counts = (
        captures.filter(F.col("response.refers_to").isNotNull())
        .groupBy(original_id)
        .count()
    )
    keyed_captures = captures.select("*", original_id)
    return salted_join(
        keyed_captures, originals, ["holder"], "capture_id", "left", revisit_counts
    ).drop("holder")


def _compare_record_ids(one: Column, other: Column) -> Column:
    one, other = one["record_id"], other["record_id"]
    return (one > other).cast("int") - (one < other).cast("int")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages with duplicate payloads, taking the one with the largest id as ``original``."""
    digests = materialize(pages.select("page_id", "url", "digest"))
    duplicates = find_duplicates_by_digest(
        digests, "page_id", F.max(F.struct("page_id", "url"))
    )
    revisits = duplicates.filter("page_id < original.page_id")
    return materialize(revisits.select("page_id", "digest", "original").distinct())


def _serialize_pages(batch: pa.RecordBatch, date: str, level: int) -> Columns:
    """Serialize a batch of pages to gzip members, omitting the final zero byte the writer adds."""
    gzip_members = [
        format_record(headers, block, level)
        for page in zip(*batch.to_pydict().values())
        for headers, block in _transaction(*page, date)
    ]
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
    if gzip_members[-1][-1]:
        gzip_members.append(zlib.compress(b"", wbits=31))
    return {"content": [b"".join(gzip_members)[:-1]]}


def _transaction(
    page_id: int, url: str, payload: bytes, original: dict | None, date: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield the headers and block of a page's request, response or revisit, and metadata records."""
    uri = _escape_url(url)
    digest = hashlib.sha1(payload).digest()
    request_id, response_id, metadata_id = _record_ids(page_id, url, digest)

    def build_headers(
        record_type: str, record_id: str, content_type: str, extra_headers: dict
    ) -> dict:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        return {
            **base_headers,
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
        }

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    link_header = {"WARC-Concurrent-To": response_id}
    yield build_headers(
        "request", request_id, "application/http; msgtype=request", link_header
    ), request

    record_type, extra_headers = "response", {
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}"
    }
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original:
        record_type, payload = "revisit", b""
        extra_headers["WARC-Profile"] = _REVISIT_PROFILE
        extra_headers["WARC-Refers-To"] = _record_ids(
            original["page_id"], original["url"], digest
        )[1]
        extra_headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        extra_headers["WARC-Refers-To-Date"] = date
    yield build_headers(
        record_type, response_id, "application/http; msgtype=response", extra_headers
    ), http_head + payload

    fields = f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    yield build_headers(
        "metadata", metadata_id, "application/warc-fields", link_header
    ), fields


def _record_ids(page_id: int, url: str, digest: bytes) -> list[str]:
    """Derive three deterministic version 8 UUIDs from a page, so task retries give the same ids."""
    page_hash = hashlib.sha256(f"{page_id} {url} ".encode() + digest).hexdigest()
    prefix = f"{page_hash[:8]}-{page_hash[8:12]}-8{page_hash[12:15]}-8{page_hash[15:18]}-{page_hash[18:29]}"
    return [f"<urn:uuid:{prefix}{index}>" for index in range(3)]


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for path, chunks in reassemble_files(batches, _RECORD_SEPARATOR):
        try:
            yield from parse_records(chunks)
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
