"""Serialize and parse WARC 1.1 records (ISO 28500) in the IIPC's Zstandard container format.

An archive may begin with a skippable frame containing a dictionary. Each record is then one
Zstandard frame compressed with that dictionary, so records support random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import zstandard

# Zstandard frame magic numbers (RFC 8878), including the skippable frame used for the dictionary.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = {
    "warc-type": r"[\w-]+",
    "warc-record-id": r"<\S+:\S+>",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"\d{1,18}",
}
_RECORD_TERMINATOR = b"\r\n\r\n"

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 2 << 20
# Decompress in small chunks to bound the output of a single call (decompression bomb protection).
_DECOMPRESS_CHUNK_BYTES = 2048


class InvalidRecord(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A record with its frame's byte range. Header names are lowercase. Check ``error`` first."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and adding the block digest and content length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join([_SUPPORTED_VERSIONS[-1], *lines]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def compress_archives(
    records: Iterable[bytes], archive_bytes: int, level: int
) -> Iterator[bytes]:
    """Compress records into archives of about ``archive_bytes`` each.

    Each archive gets a dictionary trained on its first records, unless there are too few of them.
    """
    records = iter(records)
    while training_records := _take_bytes(records, min(_TRAINING_BYTES, archive_bytes)):
        frames, dictionary = [], None
        samples = [record[:_DICTIONARY_BYTES] for record in training_records]
        with suppress(zstandard.ZstdError):
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=256, d=8
            )
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            frames.append(
                struct.pack(
                    _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict)
                )
                + compressed_dict
            )
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        frames += map(compress, training_records)
        frames += _take_bytes(
            map(compress, records), archive_bytes - sum(map(len, frames))
        )
        yield b"".join(frames)


def _take_bytes(items: Iterator[bytes], size: int) -> list[bytes]:
    batch = []
    while size > 0 and (item := next(items, None)):
        batch.append(item)
        size -= len(item)
    return batch


def skippable_frame_header(size: int) -> bytes:
    """Return a frame header that tells readers to skip the next ``size`` bytes."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGICS[0], size)


def read_archive(
    content: bytes | memoryview, max_record_bytes: int
) -> Iterator[Record]:
    """Yield each record or corrupt byte range, resuming at the next frame after an error."""
    data = memoryview(content).cast("B")
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(data):
        end = None
        try:
            if skippable := _read_skippable_frame(data, offset):
                magic, body, end = skippable
                if magic == _DICTIONARY_MAGIC and offset == 0:
                    decompressor = _build_dictionary_decompressor(
                        body, max_record_bytes
                    )
            else:
                record, end = _decompress_frame(
                    decompressor, data, offset, max_record_bytes
                )
                yield Record(offset, end - offset, *parse_warc_record(record))
        except (InvalidRecord, zstandard.ZstdError) as error:
            if end is None:
                next_frame = re.compile(re.escape(_FRAME_MAGIC)).search(
                    data, offset + 1
                )
                end = next_frame.start() if next_frame else len(data)
            yield Record(offset, end - offset, error=str(error))
        offset = end


def parse_warc_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and payload, validating fields, length and digests."""
    head, _, rest = record.partition(_RECORD_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidRecord("not a WARC 1.0 or 1.1 record")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecord("a header line has no colon")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_FIELDS.items():
        if not re.fullmatch(pattern, headers.get(name, ""), re.ASCII):
            raise InvalidRecord(f"{name} is missing, repeated or malformed")
    if len(rest) != int(headers["content-length"]) + len(
        _RECORD_TERMINATOR
    ) or not rest.endswith(_RECORD_TERMINATOR):
        raise InvalidRecord("content-length does not match the block")

    payload = block = rest[: -len(_RECORD_TERMINATOR)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_RECORD_TERMINATOR)[2]
    _verify_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _encode_base32(digest):
            raise InvalidRecord(f"{name} does not match")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _read_skippable_frame(
    data: memoryview, offset: int
) -> tuple[int, memoryview, int] | None:
    """Return the frame's magic number, content and end offset, or None if it is not skippable."""
    start = offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
    magic, size = (
        struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
        if start <= len(data)
        else (0, 0)
    )
    if magic not in _SKIPPABLE_MAGICS:
        return None
    if start + size > len(data):
        raise InvalidRecord("the archive ends inside a skippable frame")
    return magic, data[start : start + size], start + size


def _build_dictionary_decompressor(
    body: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if body[: len(_FRAME_MAGIC)] == _FRAME_MAGIC:
        body, _ = _decompress_frame(zstandard.ZstdDecompressor(), body, 0, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(
        bytes(body), zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dictionary)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor,
    data: memoryview,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if offset == len(data):
            raise InvalidRecord("the archive ends inside a frame")
        chunk = data[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise InvalidRecord(f"the frame holds more than {max_bytes} bytes")
    return bytes(content), offset - len(stream.unused_data)
