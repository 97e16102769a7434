"""Serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_CHUNK_BYTES = 1 << 14
MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. ``offset`` is the byte offset of its gzip member. Header names are lowercased.

    ``status`` is ``ok``, or names the first check that failed: ``bad_gzip``, ``truncated``, ``too_large``,
    ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``.
    """

    offset: int
    status: str
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def pack_record(headers: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize a record as a gzip member, adding the block length and digest and omitting ``None`` headers."""
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        gzip_level,
        _GZIP_WBITS,
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Stream the records of an archive in order, holding only one in memory at a time.

    A corrupt byte range yields a single record with an error status, and reading resumes at the next valid member.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        status, content, buffer = _decompress_member(stream, buffer, max_record_bytes)
        if status == "ok":
            yield _parse_record(offset, content)
            offset = stream.tell() - len(buffer)
        else:
            if not in_corrupt_range:
                yield Record(offset, status)
            offset = _seek_next_member(stream, offset + 1)
        in_corrupt_range = status != "ok"


def _decompress_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[str, bytes, bytes]:
    """Decompress the gzip member starting in ``buffer``. Return its status, content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (buffer := buffer or stream.read(READ_CHUNK_BYTES)):
            return "truncated", b"", b""
        try:
            content += decompressor.decompress(buffer, max_bytes + 1 - len(content))
        except zlib.error:
            return "bad_gzip", b"", b""
        if len(content) > max_bytes:
            return "too_large", b"", b""
        buffer = decompressor.unconsumed_tail
    return "ok", bytes(content), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number at or after ``offset``, or to EOF, and return the new position."""
    while True:
        stream.seek(offset)
        window = stream.read(READ_CHUNK_BYTES + len(_GZIP_MAGIC))
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(offset + magic_index)
        if len(window) <= READ_CHUNK_BYTES:
            return offset + len(window)
        offset += READ_CHUNK_BYTES


def _parse_record(offset: int, content: bytes) -> Record:
    warc_head, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(warc_head)
    length = parse_int64(headers.get("content-length"))
    if not warc_head.startswith(b"WARC/1.") or length is None or length < 0:
        return Record(offset, "bad_header")
    if body[length:] != _BLANK_LINE:
        return Record(offset, "bad_length", headers)
    payload, http_headers = body[:length], {}
    if not _verify_digest(payload, headers.get("warc-block-digest")):
        return Record(offset, "bad_block_digest", headers)
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head)
    # A revisit's payload digest describes the omitted payload, so it cannot be verified here.
    if headers.get("warc-type") == "revisit":
        return Record(offset, "ok", headers, http_headers)
    if not _verify_digest(payload, headers.get("warc-payload-digest")):
        return Record(offset, "bad_payload_digest", headers)
    return Record(offset, "ok", headers, http_headers, payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning ``None`` if it is missing or invalid."""
    if text is None or len(text) > 20 or not text.removeprefix("-").isdecimal():
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digest(content: bytes, declared_digest: str | None) -> bool:
    """Check ``content`` against a hex or Base32 digest. WARC digests are optional, so a missing one passes."""
    if declared_digest is None:
        return True
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
