"""Sanitize the rare JSON payloads that Spark's parser would mishandle, so that it parses them correctly.

Spark's parser limits nesting depth and the length of numbers, field names and strings, and does not
strictly validate ``\\u`` escapes.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    when,
)

from adtally.session import distribute_package

# Each threshold is well below the corresponding limit in Spark's parser.
_SAFE_BRACKETS = 900
_SAFE_DIGITS = 300
_SAFE_BYTES = 40_000

_BROKEN_OR_SURROGATE_ESCAPE = r"\\u(?:(?!\p{XDigit}{4})|[dD][89a-fA-F])"
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)
_SURROGATE = re.compile(r"[\ud800-\udfff]")


@dataclass(frozen=True)
class _RawNumber:
    text: str


def sanitize_payload(
    spark: SparkSession, payload: Column, fields: Sequence[str]
) -> Column:
    """Return a struct with the sanitized payload, or null for an ordinary payload, which never leaves the JVM.

    The struct's ``payload`` is empty if the original is not a JSON object. Otherwise it contains only ``fields``,
    with values of the same JSON types; string values are moved to the ``texts`` map. A string with an unpaired
    surrogate cannot be stored losslessly, so it is replaced with an array, which matches no column type.
    """
    distribute_package(spark)

    def sanitize_batch(payloads: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"payload": pa.string(), "texts": pa.map_(pa.string(), pa.string())}
        )
        return pa.array(
            [text and _sanitize_json(text, fields) for text in payloads.to_pylist()],
            result_type,
        )

    sanitize_udf = arrow_udf(
        sanitize_batch, "struct<payload: string, texts: map<string, string>>"
    )
    return sanitize_udf(when(_needs_sanitizing(payload), make_valid_utf8(payload)))


def _needs_sanitizing(payload: Column) -> Column:
    size_bytes = octet_length(payload)
    has_many_brackets = regexp_count(payload, lit(r"[\[{]")) > _SAFE_BRACKETS
    is_oversized = (
        (size_bytes > _SAFE_BYTES)
        | has_many_brackets
        | payload.rlike(rf"(?<!\d)\d{{{_SAFE_DIGITS}}}")
    )
    has_unsafe_escape = payload.contains("\\u") & payload.rlike(
        _BROKEN_OR_SURROGATE_ESCAPE
    )
    return has_unsafe_escape | ((size_bytes > _SAFE_BRACKETS) & is_oversized)


def _sanitize_json(payload: str, fields: Sequence[str]) -> dict:
    try:
        parsed = _parse_json(_collapse_nested_json(payload))
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return {"payload": "", "texts": {}}
    values = {name: parsed[name] for name in fields if parsed.get(name) is not None}
    strings = {
        name: value
        for name, value in values.items()
        if isinstance(value, str) and not _SURROGATE.search(value)
    }
    members = [
        f'"{name}":' + ('""' if name in strings else _to_safe_literal(value))
        for name, value in values.items()
    ]
    return {"payload": "{" + ",".join(members) + "}", "texts": strings}


def _to_safe_literal(value: object) -> str:
    if not isinstance(value, _RawNumber):
        return "[]"
    return (
        value.text
        if len(value.text) < _SAFE_DIGITS
        else repr(float(value.text)).replace("inf", "1e999")
    )


def _collapse_nested_json(payload: str) -> str:
    """Validate each nested array and object and replace it with an empty array. Supports any nesting depth."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(payload):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse_json("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) != 2:
        raise ValueError("Not one whole object")
    return "".join(stack[0] + stack[1])


def _parse_json(text: str) -> object:
    """Parse JSON, keeping numbers as raw text. ``parse_constant=int`` rejects NaN and Infinity."""
    return json.loads(
        text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )
