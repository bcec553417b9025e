"""Strict CSV parsing and type conversion.

Spark's built-in CSV parser is too permissive for loads that must reject invalid input: it reads
the decimal '1,16' as 116 and accepts stray quotes.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = (
    rf'"?((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'
)
_RECORD_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_RECORD_FIELD_PATTERN}(?:,{_RECORD_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def split_line(line: Column) -> Column:
    """Split a line into fields without their enclosing quotes; null if quoting is malformed."""
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1),
    )


def extract_field(fields: Column, position: Column | int) -> Column:
    """Return a field from ``split_line`` with quotes unescaped, or null if empty or missing."""
    text = get(fields, position)
    return when(text != "", replace(text, lit('""'), lit('"')))


def is_valid_record(text: Column) -> Column:
    """Check that quotes enclose whole fields and line breaks occur only inside quoted fields."""
    return text.rlike(_RECORD_PATTERN)


def parse_record(text: Column) -> Column:
    """Parse a record that passes ``is_valid_record``. Empty fields become null unless quoted."""

    def unquote_field(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    comma_terminated = concat(text, lit(","))
    return transform(
        regexp_extract_all(comma_terminated, lit(f"({_RECORD_FIELD_PATTERN}),"), 1),
        unquote_field,
    )


def format_field(text: Column, quote_empty: bool = False) -> Column:
    """Quote and escape a field as needed. ``quote_empty`` keeps empty strings distinct from null."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = reduce(
        or_, map(text.contains, '",\r\n'), (text == "") & lit(quote_empty)
    )
    return when(needs_quotes, quoted).otherwise(text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is invalid.

    Numbers consist of an optional sign, digits and, for decimals, an optional fraction. Surrounding
    spaces are allowed. Decimals are rounded to their scale and must then be in range.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
