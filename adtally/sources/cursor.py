"""Consumer cursors for incremental reads, stored as JSON records with an ISO-8601 ``last_ts``."""

import json
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.times import parse_utc
from adtally.sources.files import HadoopFileSystem
from adtally.sources.readers import Source


def parse_cursor(record: Mapping[str, Any]) -> datetime | None:
    """Parse the cursor from a record, or return ``None`` if it has none."""
    last_ts = record.get("last_ts")
    return parse_utc(last_ts) if last_ts else None


def serialize_cursor(cursor: datetime | None) -> dict[str, str | None]:
    """Serialize a cursor to a record with microsecond precision."""
    return {"last_ts": cursor.isoformat() if cursor else None}


def load_cursor(spark: SparkSession, path: str) -> datetime | None:
    """Load the saved cursor, or return ``None`` if the file or key is missing. A corrupt record raises an error."""
    fs = HadoopFileSystem(spark, path)
    return parse_cursor(json.loads(fs.read_text(path))) if fs.exists(path) else None


def save_cursor(spark: SparkSession, path: str, cursor: datetime | None) -> None:
    """Write a new cursor record. An existing one is never overwritten."""
    HadoopFileSystem(spark, path).publish_text(
        path, json.dumps(serialize_cursor(cursor))
    )


def scan_from_cursor(
    spark: SparkSession, source: Source, cursor_path: str
) -> DataFrame:
    """Read the source events after the cursor saved at ``cursor_path``, or all events if there is no cursor."""
    return source.read(spark, after=load_cursor(spark, cursor_path))
