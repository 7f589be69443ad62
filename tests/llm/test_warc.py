"""Test WARC round trips, compatibility with other writers, and corruption reporting."""

import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples
from wardlens.llm import queries, warc, warc_format
from wardlens.sources.tables import local_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(body=b"hello", **overrides):
    """Build a record as another tool might write it. All records and corruption here are synthetic."""
    fields = {
        "WARC-Type": "resource",
        "warc-record-id": "<urn:test:1>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}",
        "Note": "folded\r\n  line",
        "Content-Length": len(body),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{header}\r\n".encode() + body + b"\r\n\r\n"


def read(*frames):
    return list(warc_format.read_archive(b"".join(frames), max_record_bytes=100_000))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary(pack):
    bodies = [generate_text(i, 80).encode() for i in range(200)]
    dictionary = zstandard.train_dictionary(
        2000, [make_warc_record(body) for body in bodies]
    )
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(make_warc_record(b))
        for b in bodies
    ]
    dictionary_bytes = pack(dictionary.as_bytes())
    records = read(
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)), dictionary_bytes, *frames
    )
    assert [(r.payload, r.length) for r in records] == list(
        zip(bodies, map(len, frames))
    )
    assert (records[0].offset, records[0].headers["note"]) == (
        8 + len(dictionary_bytes),
        "folded line",
    )
    assert all(r.error for r in read(*frames))


@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            zstandard.compress(make_warc_record(Content_Length=4)),
            "content-length does not match",
        ),
        (
            zstandard.compress(make_warc_record(Content_Length="five")),
            "content-length is missing",
        ),
        (zstandard.compress(make_warc_record(WARC_Date=None)), "warc-date is missing"),
        (
            zstandard.compress(make_warc_record().replace(b"hello", b"jello")),
            "digest does not match",
        ),
        (zstandard.compress(make_warc_record() * 2), "content-length does not match"),
        (zstandard.compress(b"HTTP/1.1 200 OK\r\n\r\n"), "not a WARC"),
        (
            zstandard.compress(make_warc_record(bytes(200_000))),
            "more than 100000 bytes",
        ),
        (zstandard.compress(make_warc_record())[:-20], ""),
        (b"no frame at all", "zstd"),
    ],
    ids=range(9),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    valid_frame = zstandard.compress(make_warc_record())
    first, corrupt, last = read(valid_frame, damaged, valid_frame)
    assert (first.payload, last.payload, corrupt.payload) == (b"hello", b"hello", None)
    assert error in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(valid_frame),
        len(damaged),
    )


def test_truncated_archive_reports_error():
    assert (
        "ends inside a frame"
        in read(zstandard.compress(make_warc_record())[:-3])[0].error
    )
    assert "skippable" in read(warc_format.skippable_frame_header(9))[0].error


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_html = generate_text(0, 300_000)
    large_html = "é" * 50
    small_html = "x" * 99
    rows = [
        (None, "a", "no id"),
        (1, None, None),
        (2, "b\r\nWARC-Type: x", ""),
        (3, "ü", long_html),
    ]
    rows += [
        (5, "c", large_html),
        (5, "c", large_html),
        (6, "a", large_html),
        (7, "d", small_html),
        (8, "e", small_html),
    ]
    rows += [
        (i, "f", f"\r\n\r\nWARC/1.1\r\n{generate_text(i, 90)}") for i in range(9, 300)
    ]
    pages_df = local_table(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(("digest", "payload", "page", "salt"), lit("mine"))
    )
    warc.write_archives(pages_df, f"{tmp_path}/new", archive_bytes=100_000)
    archives = [path.read_bytes() for path in tmp_path.glob("new/part-*")]
    assert len(archives) > 2 and any(
        archive.startswith(b"\x5d\x2a\x4d\x18") for archive in archives
    )

    records_df = warc.read_archives(spark, f"{tmp_path}/new")
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    stored_df = records_df.select(
        col("headers")["warc-page-id"].cast("long"), "payload", "error"
    )
    assert collect_sorted_tuples(stored_df) == [
        (i, b"" if i == 6 else payload, None) for i, payload in payloads
    ]
    assert collect_sorted_tuples(warc.list_captures(records_df).drop("error")) == [
        (i, len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", 5) if i == 6 else ("response", None))
        for i, payload in payloads
    ]


def test_empty_input(spark, tmp_path):
    warc.write_archives(local_table(spark, [], PAGES_SCHEMA), f"{tmp_path}/new")
    assert (
        warc.list_captures(warc.read_archives(spark, f"{tmp_path}/new")).collect() == []
    )


def test_archived_pages_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.ARCHIVED_PAGES_SQL, data_dir)
    assert_tables_equal(queries.archived_pages(spark, data_dir), expected)
