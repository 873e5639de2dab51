"""Repair truncated JSON arrays. Runs on executors, on malformed values only.

Uses Python's JSON parser because Spark's cannot distinguish truncation from other syntax errors.
"""

import codecs
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ARRAY_START_PATTERN = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_ELEMENT_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n]*(?:,[ \t\r\n]*|\Z)")
_STRING_OR_BRACKET_PATTERN = re.compile(r'"(?:[^"\\]+|\\.)*"?|[\[\]{}]', re.DOTALL)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
# Any truncated member, number, string, key or literal is completed by one of these suffixes.
_COMPLETION_SUFFIXES = (
    *("", "0", ":0", '"":0'),
    *('0000"', 'n"', '0000":0', 'n":0'),
    *(
        literal[pos:]
        for literal in ("true", "false", "null")
        for pos in range(1, len(literal))
    ),
)
# Python's decoder treats these bytes as incomplete, although no valid character starts with them.
_SURROGATE_PREFIX_PATTERN = re.compile(rb"\xed[\xa0-\xbf]")


def repair_truncated_arrays(values: Column) -> Column:
    """Apply `repair_truncated_array` to each value of a binary column."""

    @arrow_udf("string")
    def repair_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [repair_truncated_array(value) for value in batch.to_pylist()], pa.string()
        )

    return repair_batch(values)


def repair_truncated_array(value: bytes | None) -> str | None:
    """Return a JSON array string of the complete elements before the truncation point.

    Return None unless `value` is an incomplete prefix of a valid array of objects and nulls.
    """
    text = _decode_partial_utf8(value or b"")
    if not (array_start := _ARRAY_START_PATTERN.match(text)):
        return None
    decoder = json.JSONDecoder(parse_int=str, parse_constant=_reject_constant)
    start = last_element_end = array_start.end()
    while decoded := _try_decode(decoder, text, start):
        element, last_element_end = decoded
        separator = _ELEMENT_SEPARATOR_PATTERN.match(text, last_element_end)
        if not separator or not isinstance(element, dict | None):
            return None
        start = separator.end()
    return (
        text[:last_element_end] + "]"
        if _is_element_prefix(decoder, text[start:])
        else None
    )


def _decode_partial_utf8(value: bytes) -> str:
    """Decode UTF-8, replacing a truncated last character with U+FFFD. Return "" if invalid."""
    try:
        text, bytes_consumed = codecs.utf_8_decode(value, "strict", False)
    except UnicodeDecodeError:
        return ""
    if _SURROGATE_PREFIX_PATTERN.match(value, bytes_consumed):
        return ""
    return text if bytes_consumed == len(value) else text + "\N{REPLACEMENT CHARACTER}"


def _is_element_prefix(decoder: json.JSONDecoder, tail: str) -> bool:
    if not tail.startswith("{"):
        return "null".startswith(tail)
    bracket_stack: list[str] = []
    for token in _STRING_OR_BRACKET_PATTERN.findall(tail):
        if token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
        elif bracket_stack[-1:] == [token]:
            bracket_stack.pop()
    closing_brackets = "".join(reversed(bracket_stack))
    return any(
        _try_decode(decoder, tail + suffix + closing_brackets, 0)
        for suffix in _COMPLETION_SUFFIXES
    )


def _try_decode(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[object, int] | None:
    try:
        return decoder.raw_decode(text, start)
    except (ValueError, RecursionError):
        return None


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")
