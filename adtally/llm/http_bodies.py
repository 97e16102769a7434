"""Decode raw HTTP response bodies, which crawlers archive exactly as received, into text."""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

MAX_PAGE_BYTES = 256 << 20

# Match browser behaviour: sniff this many bytes for a charset declaration, and decode these charsets as supersets.
_CHARSET_SNIFF_BYTES = 1024
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}

_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_META_TAG_PATTERN = re.compile(r"<meta\s[^>]*", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")


def decode_http_body(
    body: bytes,
    content_type: str | None,
    codings: str | None,
    limit: int = MAX_PAGE_BYTES,
) -> str | None:
    """Decode the comma-separated content and transfer ``codings`` in reverse order, then decode the bytes to text.

    Return ``None`` if a coding is unsupported, or the body is corrupt or decompresses to more than ``limit`` bytes.
    The charset is the first recognised one in ``content_type`` or a ``meta`` tag, defaulting to UTF-8. Invalid
    bytes are replaced with U+FFFD.
    """
    try:
        for coding in reversed((codings or "").lower().replace(",", " ").split()):
            body = _decode_coding(coding, body, limit)
    except (ValueError, OSError, zlib.error):
        return None
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    declarations = [
        content_type or "",
        *_META_TAG_PATTERN.findall(body[:_CHARSET_SNIFF_BYTES].decode("latin-1")),
    ]
    for charset in _CHARSET_PATTERN.findall(" ".join(declarations)):
        with suppress(LookupError, UnicodeError):
            codec_name = codecs.lookup(charset).name
            # Round-trip through UTF-8 because some codecs emit lone surrogates, which a UTF-8 column cannot store.
            return (
                body.decode(_CHARSET_SUPERSETS.get(codec_name, codec_name), "replace")
                .encode()
                .decode()
            )
    return body.decode(errors="replace")


def _decode_coding(coding: str, body: bytes, limit: int) -> bytes:
    match coding:
        case "identity":
            return body
        case "chunked":
            return _decode_chunked(body)
        case "gzip" | "x-gzip":
            content = _inflate(body, 16 + zlib.MAX_WBITS, limit)
        case "deflate":
            # Many servers omit the zlib header that this coding requires.
            has_header = (
                int.from_bytes(body[:2]) % 31 == 0
                and int.from_bytes(body[:1]) & 0x0F == zlib.DEFLATED
            )
            content = _inflate(
                body, zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS, limit
            )
        case "br" | "zstd":
            stream = pa.CompressedInputStream(
                pa.BufferReader(body), "brotli" if coding == "br" else coding
            )
            content = bytearray()
            while len(content) <= limit and (chunk := stream.read(1 << 20)):
                content += chunk
        case _:
            raise ValueError(f"Unknown coding {coding}")
    if len(content) > limit:
        raise ValueError("The page is too large")
    return bytes(content)


def _inflate(body: bytes, window_bits: int, limit: int) -> bytes:
    decompressor = zlib.decompressobj(window_bits)
    content = decompressor.decompress(body, limit + 1)
    if not decompressor.eof:
        raise ValueError("The page is cut off or too large")
    return content


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        position = header.end() + size
        chunks.append(body[header.end() : position])
    raise ValueError("The last chunk is missing")
