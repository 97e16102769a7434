"""Strictly parse events from unvalidated JSON. Only payloads that need sanitizing are processed in Python."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    md5,
    regexp_extract,
    right,
    schema_of_variant,
    size,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from adtally.functions.times import in_time_range
from adtally.operators.outsized_json import sanitize_payload
from adtally.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)

STATUS_ACCEPTED = "ok"

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Spark is strict about numbers but coerces any value to a string, so parse these as variants to keep the JSON type.
_STRING_ENCODED_FIELDS = [
    field.name for field in EVENT_SCHEMA if field.dataType in (TEXT, TIMESTAMP_NTZ)
]
_PAYLOAD_SCHEMA = build_schema(
    **{
        f.name: VariantType() if f.name in _STRING_ENCODED_FIELDS else f.dataType
        for f in EVENT_SCHEMA
    },
    seal=TEXT,
)
_ENVELOPE_SCHEMA = build_schema(content=ArrayType(_PAYLOAD_SCHEMA), unparsed=TEXT)
_SENTINEL_ONLY_SCHEMA = build_schema(
    content=ArrayType(build_schema(seal=TEXT)), unparsed=TEXT
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON ``payload`` into a ``status`` and the 19 event columns. Bad payloads never raise.

    The status is ``malformed`` (not a JSON object), ``bad_key`` (``event_id`` is not a UUID), ``bad_type``
    (a field does not match its column type) or ``ok``. Event columns are populated only for ``ok``. Values are
    never coerced: ``"7"`` and ``7.0`` are not integers, and ``7`` is not a string. Unknown fields are ignored,
    regardless of size. A string with an unpaired surrogate cannot be stored losslessly, so it is a type mismatch.
    """
    parsed = col("_sent")
    string_columns = {
        name: coalesce(
            col("_simplified.texts")[name],
            when(
                schema_of_variant(parsed[name]) == "STRING", parsed[name].try_cast(TEXT)
            ),
        )
        for name in _STRING_ENCODED_FIELDS
    }
    # Only hexadecimal digits matter, and lower() would spend seconds loading Unicode tables in each JVM.
    lowercase_id = translate("event_id", "ABCDEF", "abcdef")
    typed_df = (
        _parse_payload_strict(messages)
        .withColumns(
            {name: string_columns.get(name, parsed[name]) for name in EVENT_COLUMNS}
        )
        .withColumns({"event_id": lowercase_id, "ts": _parse_utc_timestamp(col("ts"))})
    )
    conversion_failures = [
        isnull(name) & parsed[name].isNotNull() & ~is_variant_null(parsed[name])
        for name in string_columns
    ]
    status = (
        when(parsed.isNull(), "malformed")
        .when(isnull("event_id") | ~col("event_id").rlike(_UUID_PATTERN), "bad_key")
        .when(reduce(or_, conversion_failures, col("_has_misfit")), "bad_type")
        .otherwise(STATUS_ACCEPTED)
    )
    is_accepted = col("status") == STATUS_ACCEPTED
    return typed_df.withColumn("status", status).select(
        *messages.columns,
        "status",
        *[when(is_accepted, col(name)).alias(name) for name in EVENT_COLUMNS],
    )


def _parse_payload_strict(messages: DataFrame) -> DataFrame:
    """Add ``_sent`` (null unless the payload is a single JSON object) and ``_has_misfit`` (a field failed to convert).

    Spark's parser stops after the first value and ignores trailing content. To detect this, the payload is wrapped
    between two sentinels holding its own hash, which it cannot contain, and must parse as the only value between them.
    """
    messages = messages.withColumn(
        "_simplified",
        sanitize_payload(messages.sparkSession, col("payload"), EVENT_COLUMNS),
    )
    payload = coalesce("_simplified.payload", "payload")
    payload_hash = md5(payload)
    sentinel = concat(lit('{"seal":"'), payload_hash, lit('"}'))
    envelope_json = concat(
        lit('{"content":['), concat_ws(",", sentinel, payload, sentinel), lit("]}")
    )
    leading, parsed, trailing = (
        get("_envelope.content", position) for position in range(3)
    )
    is_single_value = (
        (size("_envelope.content") == 3)
        & (leading["seal"] == payload_hash)
        & (trailing["seal"] == payload_hash)
    )
    has_conversion_error = col("_envelope.unparsed").isNotNull()
    # A malformed string also fails to convert, so reparse those few payloads without converting any event fields.
    is_valid_json = (
        ~has_conversion_error
        | from_json(envelope_json, _SENTINEL_ONLY_SCHEMA, _STRICT_JSON_OPTIONS)[
            "unparsed"
        ].isNull()
    )
    return messages.withColumn(
        "_envelope", from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    ).withColumns(
        {
            "_sent": when(is_single_value & is_valid_json, parsed),
            "_has_misfit": has_conversion_error,
        }
    )


def _parse_utc_timestamp(text: Column) -> Column:
    local_ts = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(TIMESTAMP_NTZ)
    offset = when(text.endswith("Z"), "+00:00").otherwise(right(text, lit(6)))
    utc_ts = local_ts - offset.try_cast("interval hour to minute")
    return when(in_time_range(utc_ts, datetime.min, datetime.max), utc_ts)
