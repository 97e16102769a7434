"""All pages and archives in these tests are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pytest

from adtally.llm.warc import (
    ArchiveLayout,
    list_archives,
    read_archives,
    restore_pages,
    write_archives,
)
from adtally.llm.warc_format import pack_record, read_records
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = pack_record({"WARC-Type": "resource"}, b"sound", 6)


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_records_are_framed_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        Random(1).randbytes(100_000),
        b"x" * 3_000_000,
    ]
    members = [pack_record({"WARC-Type": "resource"}, block, 6) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", block) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:i])) for i in range(5)
    ]


@pytest.mark.parametrize(
    ("status", "member"),
    [
        ("bad_gzip", VALID_RECORD[:-6] + b"xx" + VALID_RECORD[-4:]),
        ("bad_gzip", b"not an archive \x1f\x8b\x08\xff" * 3000),
        ("too_large", pack_record({}, bytes(5000), 6)),
        ("bad_header", make_modified_record(b"WARC/1.1", b"HTTP/1.1")),
        ("bad_header", make_modified_record(b"Length: 5", b"Length: five")),
        ("bad_length", make_modified_record(b"Length: 5", b"Length: 4")),
        ("bad_block_digest", make_modified_record(b"sound", b"found")),
        (
            "bad_payload_digest",
            pack_record({"WARC-Payload-Digest": "sha256:00"}, b"sound", 6),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(status, member):
    records = read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD), max_record_bytes=1000
    )
    assert [record.status for record in records] == ["ok", status, "ok"]


def test_reports_truncated_archive():
    assert [
        record.status
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-20]))
    ] == ["ok", "truncated"]


def test_edge_case_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    url = "https://example.com/ü?a=%20"
    rows = [
        (100 + i, url, html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, "long " * 2_000_000])
    ]
    rows += [
        (5, url, large_html),
        (-3, None, large_html),
        (-3, None, large_html),
        (None, "", large_html),
        (8, url, small_html),
        (9, url, small_html),
    ]
    rows += [(None, url, "without any id " * 9)] * 2
    output_dir = str(tmp_path / "new 100% archives")
    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "payload", "length"
    )
    manifest = write_archives(
        pages, output_dir, layout=ArchiveLayout(file_bytes=2000)
    ).collect()
    assert len(manifest) > 2 and sum(entry.records for entry in manifest) == len(rows)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(output_dir).glob("*.gz")
    )

    Path(output_dir, "left-by-a-lost-executor.warc.gz").write_bytes(VALID_RECORD)
    records = read_archives(list_archives(spark, output_dir))
    assert_rows_equal(
        restore_pages(records),
        [(page_id, url, html or "") for page_id, url, html in rows],
    )
    revisits = records.filter("record_type != 'response'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert_rows_equal(revisits, [(5, -3, 100, None), (None, -3, 100, None)])
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    archives = write_archives(
        table(spark, [(1, "a\r\nWARC-Type: revisit", "b")], PAGES_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(
        read_archives(archives).select("record_type", "url"),
        [("response", "a%0D%0AWARC-Type:%20revisit")],
    )


def test_reads_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\n<p>"
    digest = base64.b32encode(hashlib.sha1(b"<p>").digest()).decode()
    header = "WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http"
    header += f"\r\nWARC-Payload-Digest: sha1:{digest}"
    record = (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record))
    records = read_archives(list_archives(spark, str(tmp_path)))
    assert_rows_equal(
        records.select("status", "page_id", "payload"), [("ok", None, b"<p>")]
    )


def test_restore_pages_decodes_chunked_gzip_and_charset(spark, tmp_path):
    def make_response_record(url, http_headers, body):
        warc_headers = {
            "WARC-Type": "response",
            "WARC-Target-URI": url,
            "Content-Type": "application/http",
        }
        return pack_record(
            warc_headers,
            f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body,
            6,
        )

    compressed = gzip.compress("<p>Grüße".encode("latin-1"))
    headers = "Content-Type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    valid_member = make_response_record(
        "sound", headers, b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        valid_member + make_response_record("broken", headers, compressed[:9])
    )
    pages = restore_pages(read_archives(list_archives(spark, str(tmp_path))))
    assert_rows_equal(pages, [(None, "sound", "<p>Grüße"), (None, "broken", None)])


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
