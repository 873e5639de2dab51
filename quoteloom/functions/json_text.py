"""Strict JSON reading and lossless JSON writing.

Left to its defaults, `from_json` accepts single quotes and NaN, ignores whatever follows the first
value, and reads any value into a text field; `to_json` cuts instants to milliseconds. Damaged
input must be told from good input here, so these helpers close those gaps.
"""

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    from_json,
    is_valid_utf8,
    json_array_length,
    lit,
    ltrim,
    map_keys,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quoteloom.schemas import STRING, json_name, build_schema

WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_WHITESPACE = " \t\r\n"
# A member name that no input can know.
_SENTINEL = f"m{uuid.uuid4().hex}"
# Text fields that some producers write as bare numbers.
_DIGIT_FIELDS = {"id"}
# How values of other JSON types look once they have been read into a text field.
_NON_STRING_PATTERN = r"""[\[{"]|true$|false$"""
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+$"


def is_blank(text: Column, white_space: str = _JSON_WHITESPACE) -> Column:
    """Whether a text is null or holds nothing but white space."""
    return text.isNull() | text.rlike(rf"\A[{white_space}]*+\z")


def starts_with_object(text: Column) -> Column:
    return ltrim(text, lit(_JSON_WHITESPACE)).startswith("{")


def wrap_object_in_array(text: Column) -> Column:
    """JSON text with brackets put around it if it starts as an object."""
    return when(starts_with_object(text), concat(lit("["), text, lit("]"))).otherwise(
        text
    )


def parse_json_strict(text: Column, shape: DataType) -> Column:
    """Parse a text that is exactly one JSON value of the given shape; null for any other text.

    The text is parsed as the first of two members of an object, so whatever follows its first
    value displaces the second member. The parser reports a mistyped field like broken syntax;
    only after such a report is the text tokenized again to tell which it was.
    """
    framed = concat(
        lit(f'{{"{_SENTINEL}":{{"":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    is_valid_json = json_array_length(concat(lit("["), text, lit(",0]"))) == 2

    def unframed(parsed: Column) -> Column:
        members = parsed[_SENTINEL]
        is_whole = map_keys(members) == lit(["", _SENTINEL])
        return when(is_whole & (parsed["fault"].isNull() | is_valid_json), members[""])

    frame = build_schema(**{_SENTINEL: MapType(STRING, shape)}, fault=STRING)
    parsed = from_json(
        framed, frame, {**_STRICT_PARSE_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    )
    return transform(array(parsed), unframed)[0]


def evaluate_once(value: Column) -> Column:
    """`value` as a generated column, which later filters cannot copy and evaluate again."""
    return explode(array(value))


def with_parsed_records(rows: DataFrame, text: Column, record: StructType) -> DataFrame:
    """Add `records`: the elements of a `text` that is one object or one array of objects and nulls.

    It is null for any other text. Fields keep their JSON names; absent and mistyped ones are null.
    """
    listed = wrap_object_in_array(text)
    records = col("records")
    well_formed = is_valid_utf8(text) & (
        (size(records) == 1) | ~starts_with_object(text)
    )
    checked = when(well_formed, _nullify_mistyped_strings(records, listed, record))
    parsed = parse_json_strict(listed, ArrayType(to_json_schema(record)))
    return rows.withColumn("records", evaluate_once(parsed)).withColumn(
        "records", evaluate_once(checked)
    )


def to_json_schema(record: StructType) -> StructType:
    """A layout with its fields under their JSON names."""
    return build_schema(**{json_name(field.name): field.dataType for field in record})


def extract_record_fields(parsed: Column, record: StructType) -> list[Column]:
    """The fields of a struct in `json_layout`, under their column names."""
    return [parsed[json_name(name)].alias(name) for name in record.names]


def to_json_struct(columns: list[str]) -> Column:
    """A struct of `columns` under their JSON names, ready for `to_json`."""
    return struct(*(col(name).alias(json_name(name)) for name in columns))


def to_json(value: Column, keep_nulls: bool = False) -> Column:
    """JSON text with instants in UTC to the microsecond."""
    return F.to_json(
        value, {**WRITE_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()}
    )


def _nullify_mistyped_strings(
    records: Column, text: Column, record: StructType
) -> Column:
    """Null the text fields that `text` does not write as strings.

    Learning a value's JSON type costs more than all the rest of parsing, so only a text in which
    some value looks like another type is parsed a second time for it.
    """
    names = [json_name(field.name) for field in record if field.dataType == STRING]

    def looks_mistyped(name: str) -> Column:
        number = "" if name in _DIGIT_FIELDS else f"|{_NUMBER_PATTERN}"
        return array_join(records[name], "\n").rlike(
            f"(?m)^(?:{_NON_STRING_PATTERN}{number})"
        )

    def corrected(element: Column, as_written: Column) -> Column:
        result = element
        for name in names:
            allowed = (
                "^(STRING|BIGINT|DECIMAL|DOUBLE)"
                if name in _DIGIT_FIELDS
                else "^STRING"
            )
            fits = schema_of_variant(as_written[name]).rlike(allowed)
            result = result.withField(name, when(fits, element[name]))
        return result

    written = from_json(
        text, ArrayType(build_schema(**dict.fromkeys(names, VariantType())))
    )
    suspect = reduce(operator.or_, map(looks_mistyped, names))
    return when(suspect, zip_with(records, written, corrected)).otherwise(records)
