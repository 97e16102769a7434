"""Reference implementation of event message validation, using Python's standard JSON and datetime parsers."""

import json
import re
from datetime import UTC, datetime

from adtally.schemas import BIGINT, DOUBLE, EVENT_SCHEMA, INT, TIMESTAMP_NTZ

_UUID_PATTERN = re.compile(
    "-".join(f"[0-9a-fA-F]{{{digits}}}" for digits in (8, 4, 4, 4, 12))
)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)

# Synthetic JSON fields that exceed common parser limits, mapped to their expected status and parsed values.
OVERSIZED_FIELDS = {
    '"extra": ' + "[" * 1200 + "]" * 1200 + ', "bid": 3': ("ok", {"bid": 3}),
    '"extra": ' + '{"a":' * 100_000 + '"]"' + "}" * 100_000: ("ok", {}),
    '"extra": ' + "[" * 1200 + "1 2" + "]" * 1200: ("malformed", {}),
    '"extra": ' + "[" * 100_000: ("malformed", {}),
    '"extra": ' + "7" * 1200: ("ok", {}),
    '"'
    + "n" * 60_000
    + '": 1, "ts": "2024-01-01T01:00:00+01:00"': ("ok", {"ts": datetime(2024, 1, 1)}),
    '"cost": 0.25' + "0" * 1200: ("ok", {"cost": 0.25}),
    '"bid": ' + "7" * 12_000: ("bad_type", {}),
    '"device": ' + "[" * 1200 + "]" * 1200: ("bad_type", {}),
    '"device": "' + "d" * 21_000_000 + '"': ("ok", {"device": "d" * 21_000_000}),
    r'"device": "\u00ıı"': ("malformed", {}),
    r'"device": "a\ud800b"': ("bad_type", {}),
    r'"device": "\\ud83d\ude00"': ("bad_type", {}),
    r'"device": "\\user", "extra": "\ud800"': ("ok", {"device": "\\user"}),
}


def parse_payload(payload: str | None) -> tuple[str, dict]:
    """Parse a JSON payload and return its validation status and event columns."""
    null_fields = dict.fromkeys(EVENT_SCHEMA.names)
    try:
        parsed = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return "malformed", null_fields
    if not isinstance(parsed, dict):
        return "malformed", null_fields
    if not (
        isinstance(parsed.get("event_id"), str)
        and _UUID_PATTERN.fullmatch(parsed["event_id"])
    ):
        return "bad_key", null_fields
    try:
        fields = {
            field.name: _convert_value(parsed.get(field.name), field.dataType)
            for field in EVENT_SCHEMA
        }
    except (OverflowError, ValueError):
        return "bad_type", null_fields
    return "ok", fields | {"event_id": parsed["event_id"].lower()}


def _convert_value(value, data_type):
    if value is None:
        return None
    if data_type in (INT, BIGINT):
        bound = 2**31 if data_type == INT else 2**63
        if type(value) is int and -bound <= value < bound:
            return value
    elif data_type == DOUBLE:
        if type(value) in (int, float):
            return float(value)
    elif isinstance(value, str):
        if data_type != TIMESTAMP_NTZ:
            return value
        if _TIMESTAMP_PATTERN.fullmatch(value):
            return datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
    raise ValueError(f"{value!r} is no {data_type.simpleString()}")
