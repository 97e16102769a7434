"""Write pages to WARC archives with payload deduplication, and read archives with digest verification.

Tasks stream files through Arrow file systems, so a folder can be on a shared disk, HDFS or an object store.
Each file is read sequentially by a single task in constant memory, and files are read in parallel.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    when,
)

from adtally.llm.hot_keys import HotKeys
from adtally.llm.http_bodies import decode_http_body
from adtally.llm.runtime import (
    Columns,
    map_batches,
    map_partitions,
    iter_text_slices,
    sanitized_text,
)
from adtally.llm.warc_format import Record, pack_record, read_records, parse_int64
from adtally.session import materialize
from adtally.sources.files import HadoopFileSystem

# WARC profile URI for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
MANIFEST_FILENAME = "manifest.parquet"

_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 4 << 20
_RECORDS_SCHEMA = """
    path string, offset long, status string, record_type string, record_id string, page_id long, url string,
    payload_bytes long, payload_digest string, refers_to long, refers_to_record string, payload binary,
    content_type string, codings string
"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Payloads of at least ``min_revisit_bytes`` are deduplicated. Files roll over once they reach ``file_bytes``."""

    min_revisit_bytes: int = 100
    file_bytes: int = 256 << 20
    gzip_level: int = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` on shared storage.

    Among pages with the same payload, the one with the lowest id is written as a response and the rest as
    revisits. Rows tied for the lowest id are all responses, and null ids sort last. A null ``html`` becomes an
    empty payload. Whitespace and control characters in URLs are percent-encoded. Other columns are ignored.

    Returns the manifest, which is also saved in the folder: ``path``, ``records`` and ``bytes`` per file. Empty
    input produces no archive files. Each task attempt writes its own files and only one attempt is committed to
    the manifest, so executor loss cannot drop or duplicate records.
    """
    spark = pages.sparkSession
    hadoop_fs = HadoopFileSystem(spark, folder)
    folder = hadoop_fs.uri(folder)
    if hadoop_fs.exists(f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        members = (_build_page_record(row, warc_date, layout) for row in rows)
        for first_member in members:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            arrow_fs, fs_path = _resolve_path(path)
            arrow_fs.create_dir(fs_path.rpartition("/")[0])
            with arrow_fs.open_output_stream(
                f"{fs_path}.open", compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                num_records, num_bytes = 1, stream.write(first_member)
                while num_bytes < layout.file_bytes and (member := next(members, None)):
                    num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                        member
                    )
            arrow_fs.move(f"{fs_path}.open", fs_path)
            yield {"path": [path], "records": [num_records], "bytes": [num_bytes]}

    manifest = map_partitions(
        _deduplicate_payloads(pages, layout),
        write_partition,
        "path string, records long, bytes long",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILENAME}")
    return spark.read.parquet(f"{folder}/{MANIFEST_FILENAME}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive ``path`` from the folder's manifest, falling back to all ``*.warc.gz`` files without one."""
    if HadoopFileSystem(spark, folder).exists(f"{folder}/{MANIFEST_FILENAME}"):
        return spark.read.parquet(f"{folder}/{MANIFEST_FILENAME}").select("path")
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files listed in the ``path`` column and return one row per record.

    ``status`` is ``ok`` or the reason the record is corrupt. Corrupt records have no payload and do not fail the read.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload; for a revisit, they come from
    its headers. A revisit has a null ``payload``, and ``refers_to`` identifies the page that stores it.
    ``payload`` is the raw HTTP body, of type ``content_type`` and encoded with ``codings`` in the order listed.
    """

    def read_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for path in batch["path"].to_pylist():
            arrow_fs, fs_path = _resolve_path(path)
            with io.BufferedReader(
                arrow_fs.open_input_file(fs_path), _BUFFER_BYTES
            ) as stream:
                yield from _batch_rows(
                    (_record_to_row(path, record) for record in read_records(stream)),
                    "payload",
                )

    paths = archives.select("path")
    return map_batches(
        paths.repartition(max(paths.count(), 1)), read_batch, _RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` from valid response and revisit records.

    Bodies are decompressed and decoded from their own charsets by ``decode_http_body``. ``html`` is null if decoding
    fails or a revisit has no matching response. Records written by other tools have no ``page_id``.
    """
    passthrough_cols = [
        "page_id",
        "url",
        "record_type",
        "record_id",
        "refers_to_record",
    ]

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        bodies = zip(
            *(
                batch[name].to_pylist()
                for name in ("payload", "content_type", "codings")
            ),
            strict=True,
        )
        texts = (
            None if body is None else decode_http_body(body, *headers)
            for body, *headers in bodies
        )
        rows = zip(batch.select(passthrough_cols).to_pylist(), texts, strict=True)
        return _batch_rows((row | {"html": text} for row, text in rows), "html")

    records = records.filter("status = 'ok' AND record_type IN ('response', 'revisit')")
    records = materialize(
        map_batches(
            records,
            decode_batch,
            f"{records.select(*passthrough_cols).schema.toDDL()}, html string",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.select("record_id", "html").dropna().dropDuplicates(["record_id"])
    )
    originals = originals.withColumnRenamed("record_id", "refers_to_record")
    revisits = records.filter("record_type = 'revisit'").drop("html")
    hot_keys = HotKeys(revisits.groupBy("refers_to_record").count())
    revisits = hot_keys.join(revisits, originals, "refers_to_record", "left")
    return responses.unionByName(revisits).select("page_id", "url", "html")


def _deduplicate_payloads(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Replace duplicate payloads with a reference to the original page (``original_id`` and ``original_url``)."""
    payload = sanitized_text("html").cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumns(
        {"length": octet_length("payload"), "digest": sha2("payload", 256)}
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    duplicate_groups = materialize(
        payloads.groupBy("digest")
        .agg(
            first_page.alias("first"),
            count("*").alias("pages"),
            F.max("length").alias("length"),
        )
        .filter("pages > 1")
        .selectExpr(
            "digest",
            "pages",
            "length",
            "first.page_id AS original_id",
            "first.url AS original_url",
        )
    )
    originals = duplicate_groups.filter(col("length") >= layout.min_revisit_bytes).drop(
        "pages", "length"
    )
    original_id = when(
        ~col("page_id").eqNullSafe(col("original_id")), col("original_id")
    )
    hot_keys = HotKeys(duplicate_groups.select("digest", "pages"))
    return hot_keys.join(payloads, originals, "digest", "left").withColumns(
        {
            "original_id": original_id,
            "payload": when(original_id.isNull(), col("payload")).otherwise(lit(b"")),
        }
    )


def _build_page_record(page: dict, warc_date: str, layout: ArchiveLayout) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["digest"], warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["original_id"], page["original_url"], page["digest"], warc_date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['length']}\r\n\r\n"
    return pack_record(headers, http_head.encode() + page["payload"], layout.gzip_level)


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _record_to_row(path: str, record: Record) -> dict:
    headers, payload = record.headers, record.payload
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    digest = (
        declared_digest
        if algorithm == "sha256" and len(declared_digest) == 64
        else None
    )
    url = headers.get("warc-target-uri", _PLACEHOLDER_URL)
    codings = filter(
        None, map(record.http_headers.get, ("content-encoding", "transfer-encoding"))
    )
    return {
        "path": path,
        "offset": record.offset,
        "status": record.status,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": parse_int64(headers.get("warc-page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "payload_bytes": (
            parse_int64(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": (
            digest if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "refers_to": parse_int64(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
        "content_type": record.http_headers.get("content-type"),
        "codings": ", ".join(codings),
    }


def _batch_rows(rows: Iterator[dict], payload_col: str) -> Iterator[Columns]:
    """Group rows into columnar batches of about ``_BUFFER_BYTES``, estimated from the length of ``payload_col``."""
    for first_row in rows:
        batch, batch_bytes = [first_row], 0
        while (
            batch_bytes := batch_bytes + len(batch[-1][payload_col] or "") + 1000
        ) < _BUFFER_BYTES and (row := next(rows, None)):
            batch.append(row)
        yield {name: [row[name] for row in batch] for name in first_row}


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Unlike Hadoop, Arrow expects percent-encoding."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))
