"""Write web pages to Zstandard-compressed WARC archives and read them back as DataFrames."""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm import warc_format
from wardlens.llm.documents import stage
from wardlens.llm.salting import join_salted, with_salt, aggregate_salted
from wardlens.runtime.filesystem import SharedPath

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_RECORDS_SCHEMA = """
    path string, offset bigint, length bigint, headers map<string, string>, payload binary,
    error string
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. An archive rolls over once it reaches
    ``archive_bytes``. Files are committed by Spark's text sink, which protects against task
    failures on any file system, and are then renamed to ``*.warc.zst``.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id sorts
    first. Rows with the same id, url and html produce identical records. Other columns are
    ignored, and an empty DataFrame produces a directory with no records.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    url = coalesce(col("url"), lit("about:blank"))
    payloads = pages.select(
        struct("page_id", url.alias("url")).alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    payloads = with_salt(payloads, "page")
    dedup_candidates = payloads.where(octet_length("payload") >= min_revisit_bytes)
    originals = aggregate_salted(
        dedup_candidates, ["digest"], F.min("page").alias("original")
    ).where("copies > 1")
    is_revisit = col("original") != col("page")
    captures = join_salted(payloads, originals, ["digest"], "left").select(
        "page",
        "digest",
        octet_length("payload").alias("size"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_fn = partial(
        _build_archives, date=date, archive_bytes=archive_bytes, level=level
    )
    archives = captures.mapInArrow(build_fn, "content binary").select(
        col("content").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    SharedPath(pages.sparkSession, output_dir).name_parts(
        lambda part: f"{part}.warc.zst"
    )


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all archives in a directory into one row per record, decoding files in parallel.

    Each row has the frame's ``path``, ``offset`` and ``length``, the ``headers`` keyed by lowercase
    name, the ``record_type`` and the ``payload`` without HTTP headers. Nothing is silently dropped:
    a corrupt or oversized frame, a malformed header, or a length or digest mismatch produces a row
    with an ``error`` and no content, and the archive's other records are still read. Each task
    holds one compressed archive and a few megabytes of records in memory.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    decode_fn = partial(
        _decode_archives,
        schema=to_arrow_schema(schema),
        max_record_bytes=max_record_bytes,
    )
    records = files.select("path", "content").mapInArrow(decode_fn, schema)
    return records.withColumn("record_type", _get_header("WARC-Type"))


def list_captures(records: DataFrame) -> DataFrame:
    """List the responses, revisits and errors from ``read_archives`` with page and payload details.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the response as read.
    A revisit inherits them from the response it ``refers_to``; they are null if that is missing.
    """
    is_response = col("record_type") == "response"
    page_id = _get_header(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id")
    response_metadata = struct(
        page_id,
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    response_id = when(is_response, _get_header("WARC-Record-ID"))
    captures = records.where(
        "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    ).select(
        page_id,
        "record_type",
        "error",
        response_id.otherwise(_get_header("WARC-Refers-To")).alias("response_id"),
        when(is_response, response_metadata).alias("own"),
        struct("path", "offset").alias("frame"),
    )
    captures = stage(with_salt(captures, "frame").drop("frame"))
    responses = aggregate_salted(
        captures, ["response_id"], F.min("own").alias("response")
    )
    return join_salted(captures, responses, ["response_id"], "left").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(~is_response, col("response.page_id")).alias("refers_to"),
        "error",
    )


def _get_header(name: str) -> Column:
    return col("headers")[name.lower()]


def _build_archives(
    batches: Iterable[pa.RecordBatch], date: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    records = (
        _format_capture_record(date=date, **row)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    for archive in warc_format.compress_archives(records, archive_bytes, level):
        # The text sink appends a newline to each file, so wrap that byte in a skippable frame.
        yield pa.record_batch(
            {"content": [archive + warc_format.skippable_frame_header(1)]}
        )


def _format_capture_record(
    page: dict, digest: str, size: int, original: dict | None, payload: bytes, date: str
) -> bytes:
    def make_record_id(page: dict) -> str:
        id_hash = hashlib.sha256(
            f"{page['page_id']} {digest} {page['url']}".encode()
        ).digest()
        return f"<{UUID(bytes=id_hash[:16], version=4).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        _PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = quote(original["url"], _URI_SAFE_CHARS)
        headers["WARC-Refers-To-Date"] = date
    return warc_format.format_record(
        headers, _HTTP_HEADER_TEMPLATE.format(size).encode() + payload
    )


def _decode_archives(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in warc_format.read_archive(
                content.as_buffer(), max_record_bytes
            ):
                rows.append({"path": path, **record._asdict()})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
