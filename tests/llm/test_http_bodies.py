"""Tests for HTTP body decoding. All bodies are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pyarrow as pa
import pytest

from adtally.llm.http_bodies import decode_http_body

PAGE = "<p>Grüße, 5 €" * 40
COMPRESSED_BODIES = {
    "gzip": gzip.compress(PAGE.encode()),
    "deflate": zlib.compress(PAGE.encode()),
    "Deflate": zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS),
    "br": pa.compress(PAGE.encode(), "brotli", asbytes=True),
    "zstd": pa.compress(PAGE.encode(), "zstd", asbytes=True),
}


def chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 17] for start in range(0, len(body), 17)]
    return (
        b"".join(b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nTrailer: x\r\n\r\n"
    )


@pytest.mark.parametrize("coding", COMPRESSED_BODIES)
def test_decodes_codings_in_reverse_order(coding):
    assert decode_http_body(COMPRESSED_BODIES[coding], None, coding) == PAGE
    assert (
        decode_http_body(
            chunked(COMPRESSED_BODIES[coding]), None, f"identity,{coding}, chunked"
        )
        == PAGE
    )


@pytest.mark.parametrize("coding", COMPRESSED_BODIES)
def test_truncated_or_oversized_body_returns_none(coding):
    assert decode_http_body(COMPRESSED_BODIES[coding][:-6], None, coding) is None
    assert (
        decode_http_body(
            COMPRESSED_BODIES[coding], None, coding, limit=len(PAGE.encode()) - 1
        )
        is None
    )
    assert (
        decode_http_body(
            COMPRESSED_BODIES[coding], None, coding, limit=len(PAGE.encode())
        )
        == PAGE
    )


def test_unknown_coding_or_missing_chunks_returns_none():
    assert decode_http_body(b"abc", None, "compress") is None
    assert decode_http_body(chunked(PAGE.encode())[:100], None, "chunked") is None


@pytest.mark.parametrize(
    ("text", "encoding", "content_type"),
    [
        (PAGE, "cp1252", 'text/html; Charset="ISO-8859-1"'),
        (PAGE, "utf-16", "text/html; charset=latin-1"),
        ("<meta charset=koi8-r>мост", "koi8-r", "text/html"),
        ("<meta charset=koi8-r>мост", "utf-8", "text/html; charset=utf-8"),
        (
            '<meta content="text/html; charset=Shift_JIS">橋',
            "shift_jis",
            "text/html; charset=unheard-of",
        ),
        (PAGE, "utf-8", "text/html; charset=base64"),
        ("+2AA-", "utf-8", "text/html; charset=utf-7"),
        ("", "utf-8", None),
    ],
    ids=range(8),
)
def test_detects_charset(text, encoding, content_type):
    assert decode_http_body(text.encode(encoding), content_type, None) == text


def test_replaces_undecodable_bytes():
    assert decode_http_body(b"a\xffb", None, None) == "a�b"
