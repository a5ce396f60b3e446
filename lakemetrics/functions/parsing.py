"""Strict parsing of strings into their declared data types.

Spark's casts are lenient: they accept ``1e3`` as a decimal, ``2021`` as a date, and surrounding
whitespace. In source files such values indicate misaligned or corrupt fields, so each value must
first match the exact format of its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from lakemetrics.functions.dates import ISO_DATE

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    DateType: ISO_DATE,
    TimestampNTZType: ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_string_type(data_type: DataType) -> bool:
    """Check whether the data type is a string or varchar."""
    return isinstance(data_type, (StringType, VarcharType))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``; return null if empty, malformed, too long or out of range.

    Whitespace is not trimmed. Decimals are rounded half away from zero.
    """
    if isinstance(data_type, VarcharType):
        return F.when(F.length(text).between(1, data_type.length), text)
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    pattern = _TYPE_PATTERNS.get(type(data_type))
    value = text.try_cast(data_type)
    return value if pattern is None else F.when(matches_pattern(text, pattern), value)


def parse_customer_id(text: Column) -> Column:
    """Parse a customer id of 1 to 18 digits, optionally space-padded; return null if invalid."""
    digits = F.trim(text)
    return F.when(matches_pattern(digits, "[0-9]{1,18}"), digits.try_cast("bigint"))
