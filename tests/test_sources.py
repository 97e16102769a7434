import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import coalesce, col, to_date, when

from adtally.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from adtally.sources.cursor import load_cursor, save_cursor, scan_from_cursor
from adtally.sources.readers import Source
from tests.odd_tables import DST_GAP_TIMESTAMP, ONE_MICROSECOND
from tests.support import assert_rows_equal, event, make_df, get_query_plan

CURSOR = DST_GAP_TIMESTAMP
EVENTS = [
    event("at", ts=CURSOR),
    event("after", ts=CURSOR + ONE_MICROSECOND),
    event("untimed", ts=None),
]


def make_external_events_df(spark):
    """Return EVENTS as a DataFrame with timezone-aware timestamps and 32-bit job IDs."""
    ts_exprs = [
        when(col("event_id") == e["event_id"], e["ts"].replace(tzinfo=UTC))
        for e in EVENTS
        if e["ts"]
    ]
    overrides = {"ts": coalesce(*ts_exprs), "job_id": col("job_id").cast("int")}
    return make_df(spark, EVENTS, EVENT_SCHEMA).withColumns(overrides)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_every_format_with_declared_schema(spark, tmp_path, file_format):
    path = str(tmp_path / "events")
    writer = make_external_events_df(spark).write.format(file_format)
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").save(path)
    source = Source(path, file_format)

    assert source.read(spark).schema == source.stream(spark).schema == EVENT_SCHEMA
    assert_rows_equal(
        source.read(spark), [[row[name] for name in EVENT_COLUMNS] for row in EVENTS]
    )
    incremental_df = source.read(spark, after=CURSOR)
    assert_rows_equal(incremental_df.select("event_id"), [("after",)])
    assert "GreaterThan(ts," in get_query_plan(incremental_df)


def test_cursor_prunes_older_date_partitions(spark, tmp_path):
    events_df = make_df(
        spark, [*EVENTS, event("old", ts=datetime(2020, 1, 1))]
    ).withColumn("day", to_date("ts"))
    events_df.write.partitionBy("day").parquet(str(tmp_path / "events"))
    incremental_df = Source(str(tmp_path / "events"), date_column="day").read(
        spark, after=CURSOR
    )
    assert_rows_equal(incremental_df.select("event_id"), [("after",)])
    assert (
        ">= 2023-03-12"
        in get_query_plan(incremental_df)
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        (None, ["at", "after", "untimed"]),
        ({}, ["at", "after", "untimed"]),
        ({"last_ts": None}, ["at", "after", "untimed"]),
        ({"last_ts": "2023-03-12T02:30:00"}, ["after"]),
        ({"last_ts": "2023-03-12T09:30:00+07:00"}, ["after"]),
        ({"last_ts": "2023-03-12T02:30:00.000001Z"}, []),
    ],
)
def test_scan_from_saved_cursor(spark, tmp_path, record, expected):
    make_df(spark, EVENTS).write.parquet(str(tmp_path / "events"))
    if record is not None:
        (tmp_path / "cursor.json").write_text(json.dumps(record))
    scanned_df = scan_from_cursor(
        spark, Source(str(tmp_path / "events")), str(tmp_path / "cursor.json")
    )
    assert_rows_equal(
        scanned_df.select("event_id"), [(event_id,) for event_id in expected]
    )


def test_save_cursor_never_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "cursor.json")
    save_cursor(spark, path, CURSOR + ONE_MICROSECOND)
    with pytest.raises(FileExistsError):
        save_cursor(spark, path, None)
    assert load_cursor(spark, path) == CURSOR + ONE_MICROSECOND


def test_corrupt_cursor_raises_instead_of_triggering_full_load(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "cursor.json").write_text('{"last_ts": "2024')
    with pytest.raises(json.JSONDecodeError):
        load_cursor(spark, str(tmp_path / "cursor.json"))
