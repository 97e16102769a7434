import random
from datetime import datetime
from itertools import permutations

import pytest

from adtally.operators.outsized_json import sanitize_payload
from adtally.operators.payloads import parse_messages
from adtally.plans import ingest, queries
from adtally.schemas import (
    AD_REPORT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_MESSAGE_SCHEMA,
    JOB_POSTING_SCHEMA,
    PUBLISHER_SCHEMA,
    TRACKING_WRITE_SCHEMA,
)
from adtally.sources.readers import read_table, read_tracking
from tests.plain_json import OVERSIZED_FIELDS, parse_payload
from tests.support import assert_rows_equal, get_data_dir, event, make_df, settings

# All payloads here are synthetic test data, and most are intentionally malformed.
EVENT_ID_FIELD = '"event_id": "0123ABCD-0000-4000-8000-00000000abcd"'
VALID_PAYLOAD = f"{{{EVENT_ID_FIELD}}}"
PAYLOAD_CASES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "timed out",
        '{"event_id": 7, "bid": "x"}',
    ],
    *[
        VALID_PAYLOAD + suffix
        for suffix in ("\n", " x", "]", ",{}", "{}", '],"other":[', ',{"seal":"x"}]}')
    ],
    *[prefix + VALID_PAYLOAD for prefix in (" ", "\ufeff", '{}],"content":[{},')],
    *[VALID_PAYLOAD[:-2] + suffix for suffix in ('"', '",}', '\\n"}')],
    *[
        f"[{VALID_PAYLOAD}]",
        f'{{"inner": {VALID_PAYLOAD}}}',
        VALID_PAYLOAD.upper(),
        VALID_PAYLOAD.replace('"', "'"),
    ],
]
NUMERIC_VALUES = [
    *[
        "0",
        "-0",
        "7",
        "7.0",
        "7e0",
        "07",
        "+7",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "1" + "0" * 40,
        "0.1",
        "1e-7",
        "1e999",
        "NaN",
        '"NaN"',
    ],
]
NON_NUMERIC_VALUES = [
    *[
        "null",
        "true",
        '"7"',
        '""',
        '"null"',
        "[7]",
        "{}",
        '{"a": 1, "a": 2}',
        '[{"a": 1, "a": 2}]',
    ],
    *['" \\u00e9\\"\\\\\\ud83d\\ude00"', '"\\q"', '"a\tb"'],
]
TIMESTAMP_VALUES = [
    *[
        "2024-02-29T23:59:59Z",
        "2023-02-29T10:00:00Z",
        "2023-03-12T02:30:00.5Z",
        "2024-01-01T00:00:00+05:30",
    ],
    *[
        "2024-01-01T00:00:00-00:30",
        "2024-01-01T00:00:00+23:59",
        "2024-01-01T00:00:00+24:00",
        "2024-01-01",
    ],
    *[
        "2024-01-01T00:00:00.123456Z",
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01T00:00:00.Z",
    ],
    *[
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00",
    ],
    *[
        "2024-01-01T00:00:00Z\\n",
        "0000-01-01T00:00:00Z",
        "1500-06-01T00:00:00Z",
        "0001-01-01T00:00:00+01:00",
    ],
]
FIELD_NAMES = ["bid", "job_id", "cost", "device", "ts", "extra", "seal", "unparsed"]
FIELD_CASES = [
    *[
        f'"{name}": {value}'
        for name in FIELD_NAMES
        for value in NUMERIC_VALUES + NON_NUMERIC_VALUES
    ],
    *[f'"ts": "{timestamp}"' for timestamp in TIMESTAMP_VALUES],
    *[
        '"bid": 3, "bid": 3',
        '"extra": 1, "extra": 2',
        '"Bid": "x"',
        '"b\\u0069d": 4',
        '"inner": {"bid": "x"}',
    ],
]


def find_parser_mismatches(spark, payloads):
    """Return the payloads on which the Spark and Python parsers disagree, mapped to Spark's status."""
    rows = parse_messages(
        make_df(
            spark, [{"payload": payload} for payload in payloads], EVENT_MESSAGE_SCHEMA
        )
    ).collect()
    actual = {
        row.payload: (row.status, {name: row[name] for name in EVENT_COLUMNS})
        for row in rows
    }
    return {
        payload: actual[payload][0]
        for payload in payloads
        if actual[payload] != parse_payload(payload)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsed_payloads_match_strict_parser(spark, ansi):
    payloads = [
        *PAYLOAD_CASES,
        *(f"{{{EVENT_ID_FIELD}, {f}}}" for f in FIELD_CASES),
        *(f"{{{f}, {EVENT_ID_FIELD}}}" for f in FIELD_CASES),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert find_parser_mismatches(spark, payloads) == {}


def test_fuzzed_payloads_match_strict_parser(spark):
    rng = random.Random(9)
    seed_payloads = [
        f'{{"bid": 12, "ts": "2024-02-29T10:20:30.5+01:00", "cost": 1.5e2, "x": [{{"y": null}}], {EVENT_ID_FIELD}}}',
        f'{{"bid": [1, {{"a": 2}}], "device": {{"a": [1], "a": {{}}}}, "cost": "x", {EVENT_ID_FIELD}, "hour": {{}}}}',
    ]

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\-+.e09 \t'])
                + text[index + rng.randrange(3) :]
            )
        return text

    assert (
        find_parser_mismatches(spark, [mutate(text) for text in seed_payloads * 4000])
        == {}
    )


def test_full_message_tables_match_strict_parser(spark, odd_folder):
    for data_dir in (get_data_dir("sf0.01"), odd_folder):
        messages = read_table(spark, data_dir, "event_messages").collect()
        parse_results = {row.message_id: parse_payload(row.payload) for row in messages}
        expected = [
            (message_id, status, *fields.values())
            for message_id, (status, fields) in parse_results.items()
        ]
        assert_rows_equal(queries.conform_schema(spark, data_dir), expected)


def test_parser_limits_do_not_affect_status_or_values(spark):
    messages = [
        {"message_id": message_id, "payload": f"{{{EVENT_ID_FIELD}, {field}}}"}
        for message_id, field in enumerate(OVERSIZED_FIELDS)
    ]
    rows = (
        parse_messages(make_df(spark, messages, EVENT_MESSAGE_SCHEMA))
        .drop("payload")
        .collect()
    )
    for row, (status, expected) in zip(
        sorted(rows), OVERSIZED_FIELDS.values(), strict=True
    ):
        actual = {
            name: row[name] for name in EVENT_COLUMNS[1:] if row[name] is not None
        }
        assert (row.message_id, row.status, actual == expected) == (
            row.message_id,
            status,
            True,
        )


def test_typical_payloads_skip_python_fallback(spark):
    messages_df = read_table(spark, get_data_dir("sf0.01"), "event_messages").filter(
        r"NOT contains(payload, '\\u')"
    )
    assert messages_df.filter(
        sanitize_payload(spark, messages_df.payload, EVENT_COLUMNS).isNotNull()
    ).isEmpty()


def test_rejected_messages_keep_payload_and_reason(spark, warehouse):
    rows = [
        {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(["{", "{}", VALID_PAYLOAD])
    ]
    snapshot = ingest.check_messages(
        warehouse, make_df(spark, rows, EVENT_MESSAGE_SCHEMA)
    )
    assert_rows_equal(
        snapshot.read(ingest.REJECTED_MESSAGES_TABLE),
        [(0, None, "{", "malformed"), (1, None, "{}", "bad_key")],
    )
    assert_rows_equal(
        snapshot.read(ingest.ACCEPTED_MESSAGES_TABLE).select("message_id"), [(2,)]
    )


def test_each_event_is_either_accepted_or_quarantined_unchanged(
    spark, warehouse, odd_folder
):
    events_df = read_tracking(spark, odd_folder)
    snapshot = ingest.screen_events(warehouse, events_df)
    quarantined_df = snapshot.read(ingest.QUARANTINED_EVENTS_TABLE)
    assert quarantined_df.filter("size(problems) = 0").isEmpty()
    assert_rows_equal(
        snapshot.read(ingest.ACCEPTED_EVENTS_TABLE).union(
            quarantined_df.drop("problems")
        ),
        events_df,
    )


def test_apply_writes_handles_duplicate_and_out_of_order_writes(spark, warehouse):
    earlier_ts = datetime(2020, 1, 1)
    later_ts = datetime(2020, 1, 2)
    versions = [(earlier_ts, 9, 1), (later_ts, 2, 2), (later_ts, 3, None)]
    arrival_orders = {
        str(index): order for index, order in enumerate(permutations(versions))
    }
    ingest.import_source(
        warehouse,
        make_df(
            spark, [event(event_id) for event_id in (*arrival_orders, "untouched")]
        ),
    )
    for step in (0, 1, 2, 0):
        writes = [
            event(
                event_id,
                **dict(
                    zip(("written_at", "write_id", "clicks"), order[step], strict=True)
                ),
            )
            for event_id, order in arrival_orders.items()
        ]
        snapshot = ingest.apply_writes(
            warehouse, make_df(spark, writes, TRACKING_WRITE_SCHEMA)
        )
    current_df = ingest.read_current_events(snapshot).select("event_id", "clicks")
    assert_rows_equal(
        current_df,
        [("untouched", 50), *[(event_id, None) for event_id in arrival_orders]],
    )


def test_reprocessed_report_replaces_existing_event(spark, warehouse):
    reports_df = make_df(spark, [event("a", quality_offset=0.0)] * 2, AD_REPORT_SCHEMA)
    for tier in ("LOW", "HIGH"):
        publishers_df = make_df(
            spark, [{"publisher_id": 1, "publisher_quality": tier}], PUBLISHER_SCHEMA
        )
        snapshot = ingest.prepare_events(
            warehouse, reports_df, publishers_df, make_df(spark, [], JOB_POSTING_SCHEMA)
        )
    events_df = ingest.PREPARED_EVENTS.read(snapshot)
    assert_rows_equal(
        events_df.select("event_id", "quality_score", "campaign_id"), [("a", 85, None)]
    )
