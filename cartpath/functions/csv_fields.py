"""Strict CSV field parsers. Each expression returns null unless its input matches the expected format exactly.

Spark's built-in CSV options and casts are lenient: they trim whitespace, accept `12d` as a number and read past
an unclosed quote. An audit of malformed lines needs to detect all of these cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from cartpath.functions.labels import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_UTC_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_well_formed = _is(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, raw_fields)


def as_text(field: Column) -> Column:
    """Unquote a field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), null_if_empty(unquoted)).otherwise(
        null_if_empty(field)
    )


def as_bigint(text: Column) -> Column:
    return when(_is(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return when(_is(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def as_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted like `2019-10-04 19:01:26 UTC`."""
    return when(
        _is(text, _UTC_TIMESTAMP_PATTERN),
        substring_index(text, " ", 2).try_cast("timestamp_ntz"),
    )


def parse_as_type(text: Column, type_name: str) -> Column:
    parsers = {"bigint": as_bigint, "double": as_double, "timestamp_ntz": as_timestamp}
    return text if type_name == "string" else parsers[type_name](text)


def _is(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
