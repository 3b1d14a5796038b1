import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from deskwatch.llm.warc_format import parse_records
from tests.support.compare import values


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> bytes:
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return f"{header}{block}\r\n\r\n".encode()


def test_round_trip_deduplicates_large_payloads(spark, folder):
    large_html, small_html = "é" * 500, "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 30
    htmls = [
        large_html,
        small_html,
        large_html,
        small_html,
        None,
        "",
        large_html,
        warc_like_html,
        "y" * (17 << 20),
    ]
    # Synthetic URLs, one of which attempts header injection.
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: forged",
        *["https://example.com?q#f"] * 7,
    ]
    rows = list(zip(range(9), urls, htmls))
    rows += [rows[0], (None, "", large_html)]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_archives(pages_df.withColumn("digest", F.lit("extra")), folder / "crawl")

    captures_df = resolve_revisits(assemble_captures(read_records(folder / "crawl")))
    result_df = captures_df.selectExpr(
        "int(metadata[0].fields['page-id'])",
        "int(original.metadata[0].fields['page-id'])",
        "response.record_type",
        "sha1(original.response.payload)",
        "original.response.payload_digest",
        "response.http_status",
        "size(requests)",
    )
    digests = [hashlib.sha1((html or "").encode()).hexdigest() for html in htmls]
    assert values(result_df) == [
        (
            n,
            *((6, "revisit") if n in (0, 2) else (n, "response")),
            digest,
            digest,
            200,
            1,
        )
        for n, digest in enumerate(digests)
    ]
    assert values(captures_df.select("response.target_uri").distinct()) == [
        ("about:blank",),
        ("http://example.org/a%20b%0D%0AWARC-Type:%20forged",),
        ("https://example.com?q#f",),
    ]
    part_files = Path(folder.path).glob("crawl/part-*")
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in part_files).count(
            large_html.encode()
        )
        == 1
    )


def test_all_revisits_of_hot_payload_resolve_to_original(spark, folder, sliced):
    pages_df = spark.range(20).selectExpr(
        "id AS page_id", "'' AS url", "repeat('x', 1000) AS html"
    )
    write_archives(pages_df, folder / "crawl")
    captures_df = resolve_revisits(assemble_captures(read_records(folder / "crawl")))
    page_id_exprs = (
        f"int({prefix}metadata[0].fields['page-id'])" for prefix in ("", "original.")
    )
    assert values(captures_df.selectExpr(*page_id_exprs)) == [
        (n, 19) for n in range(20)
    ]


def test_joins_records_across_files_regardless_of_reference_direction(folder):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record(
            "response", "r2", block="HTTP/1.0 404 Not Found\nA: b\n\ngone"
        ),
        make_warc_record("metadata", "m1", "r1"),
        make_warc_record("request", "q3"),
        make_warc_record("resource", "r4"),
    ]
    gzip_records = [
        make_warc_record("response", "r1", "q1", block="HTTP/1.1 200 OK\r\n\r\nhello"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m1", "r1"),
        make_warc_record("metadata", "m2", "q1"),
        make_warc_record("metadata", "m3", "q3"),
    ]
    Path(folder.path, "a.warc").write_bytes(b"".join(plain_records))
    Path(folder.path, "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures_df = assemble_captures(read_records(folder))
    response_columns = ["capture_id", "response.http_status", "response.payload"]
    assert values(
        captures_df, *response_columns, "requests.record_id", "metadata.record_id"
    ) == [
        ("<q3>", None, None, ["<q3>"], ["<m3>"]),
        ("<r1>", 200, b"hello", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", 404, b"gone", ["<q2>"], []),
        ("<r4>", None, b"", [], []),
    ]


def test_streamed_archive_matches_in_memory_parse(folder, configure):
    configure("spark.sql.files.maxPartitionBytes", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    nested_warc = (
        make_warc_record("response", "inner").decode() * 2 + "\nWARC/\nWARC/ ??"
    )
    records = [
        make_warc_record("resource", f"r{n}", block=f"\r\n{nested_warc * n}")
        for n in range(9)
    ]
    records = [record.replace(b"??", b"\xff\0") for record in records]
    Path(folder.path, "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    Path(folder.path, "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    expected = [
        (record.record_id, record.payload)
        for record in parse_records([b"".join(records)])
    ]
    assert len(expected) == 9
    assert values(read_records(folder), "record_id", "payload") == sorted(expected * 2)


def test_truncated_streamed_archive_raises(folder):
    # The second record is intentionally truncated.
    gzip_member = gzip.compress(make_warc_record("response", "r"))
    Path(folder.path, "a.warc.gz").write_bytes(gzip_member + gzip_member[:20])
    with pytest.raises(Exception, match=r"a\.warc\.gz"):
        read_records(folder).collect()


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        make_warc_record("response", "r", block="0123456789")[:-8],
        gzip.compress(make_warc_record("response", "r"))[:-12],
        b"WARC/1.1\r\nWARC-Type: response\r\n\r\n",
        b"not an archive",
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError, match="record"):
        list(parse_records([content]))
