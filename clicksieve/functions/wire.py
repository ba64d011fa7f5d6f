"""Parse and serialize the wire format: JSON array files with one action object per line."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ACTION_SCHEMA = StructType(
    [
        StructField("unix_time", LongType()),
        StructField("category_id", StringType()),
        StructField("ip", StringType()),
        StructField("type", StringType()),
    ]
)
ACTION_FIELDS = tuple(ACTION_SCHEMA.names)

# Epoch seconds must be strictly between 0 and this limit, which rules out millisecond values and overflows.
TIME_LIMIT = 2**32

# The format producers use for nearly every line: a plausible timestamp, a numeric category and no escapes.
_CANONICAL_LINE_PATTERN = (
    r'\A\[?\{"unix_time": [1-3][0-9]{9}, "category_id": [1-9][0-9]{0,17}+, '
    r'"ip": "[0-9a-f.:]*+", "type": "[a-z]*+"\}[,\]]?\z'
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser stops after the first value and ignores trailing content. To detect that, the input
# is wrapped in an array with this sentinel as the second element: the input is one complete value only
# if the parser reaches the sentinel. The sentinel is random so that producers cannot forge it.
_SENTINEL_TYPE = uuid.uuid4().hex
_SENTINEL_JSON = f'{{"type":"{_SENTINEL_TYPE}"}}'


def is_plausible_time(unix_time: Column) -> Column:
    return (unix_time > 0) & (unix_time < TIME_LIMIT)


def is_canonical_line(line: Column) -> Column:
    """Check whether a line is a valid action in the producer format that ``parse_canonical_line`` expects."""
    return line.isNotNull() & line.rlike(_CANONICAL_LINE_PATTERN)


def parse_canonical_line(line: Column) -> Column:
    """Parse a canonical line into an action. Extracting substrings is much cheaper than creating a JSON parser."""

    def extract_between(prefix: str, suffix: str) -> Column:
        return F.substring_index(F.substring_index(line, prefix, -1), suffix, 1)

    numeric_fields = [
        extract_between(f'"{name}": ', ",") for name in ("unix_time", "category_id")
    ]
    string_fields = [extract_between(f'"{name}": "', '"') for name in ("ip", "type")]
    return F.struct(*numeric_fields, *string_fields).cast(ACTION_SCHEMA)


def strip_array_punctuation(line: Column) -> Column:
    """Strip one leading ``[``, any trailing ``]`` and ``,``, and surrounding whitespace from a line."""
    return F.regexp_extract(line, r"(?s)\A\s*+\[?+\s*+(.*[^\],\s])?", 1)


def non_empty_lines(content: Column) -> Column:
    """Split text on LF, CRLF or CR and drop empty lines."""
    return F.array_remove(F.split(content, r"[\r\n]"), "")


def _parse_with_sentinel(text: Column, element_type: DataType) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_JSON}]")),
        ArrayType(element_type),
        _STRICT_JSON,
    )


def is_valid_json(text: Column, opening_char: str) -> Column:
    """Check whether text is exactly one valid JSON object (``opening_char`` is ``{``) or array (``[``)."""
    trailing_elements = F.slice(_parse_with_sentinel(text, StringType()), 2, 2)
    is_valid = text.rlike(rf"\A\s*\{opening_char}") & (
        trailing_elements == F.array(F.lit(_SENTINEL_JSON))
    )
    return F.coalesce(is_valid, F.lit(False))


def read_action(text: Column) -> Column:
    """Parse text with the action schema. Pass the result to ``extract_action`` and ``is_complete_action``."""
    return _parse_with_sentinel(text, ACTION_SCHEMA)


def extract_action(parsed: Column) -> Column:
    """Return the action struct from a ``read_action`` result. Missing or wrongly typed fields are null."""
    return F.get(parsed, 0)


def is_complete_action(parsed: Column) -> Column:
    """Check whether the input was a single object with all four fields, so it needs no further JSON validation.

    The parser converts field-level errors to nulls, so parsing alone proves the input valid only
    when no field is null.
    """
    is_complete = (F.size(parsed) == 2) & (F.get(parsed, 1)["type"] == _SENTINEL_TYPE)
    for field in ACTION_FIELDS:
        is_complete &= extract_action(parsed)[field].isNotNull()
    return F.coalesce(is_complete, F.lit(False))


def read_action_array(content: Column) -> Column:
    """Parse a valid JSON array into actions. Non-object elements yield nulls.

    A single non-object element makes typed parsing fail for the whole array, so the fallback parses
    each element separately. With all escape sequences removed, no string contains a quote, which
    distinguishes real objects from strings that contain serialized JSON.
    """
    string_array_type = ArrayType(StringType())
    parsed_elements = F.zip_with(
        F.from_json(content, string_array_type),
        F.from_json(F.regexp_replace(content, r"\\.", ""), string_array_type),
        lambda element, stripped: F.when(
            stripped.contains('"'), F.from_json(element, ACTION_SCHEMA)
        ),
    )
    return F.coalesce(F.from_json(content, ArrayType(ACTION_SCHEMA)), parsed_elements)


def get_json_field_text(document: Column, field: str) -> Column:
    """Return a top-level JSON field as a string, or null if it is missing or the object is invalid."""
    value = F.from_json(document, StructType([StructField(field, StringType())]))[field]
    return F.when(is_valid_json(document, "{"), value)


def get_json_field_literal(document: Column, field: str) -> Column:
    """Return a top-level field of a valid JSON object as a string, preserving numeric literals exactly.

    The parser would round-trip decimals through a double, so all numbers outside strings are quoted first.
    """
    quoted = F.regexp_replace(
        document,
        r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)',
        '$1"$2"',
    )
    return F.from_json(quoted, StructType([StructField(field, StringType())]))[field]


def encode_action() -> Column:
    """Serialize the four action columns as a single-line JSON object."""
    return F.to_json(F.struct(*ACTION_FIELDS))
