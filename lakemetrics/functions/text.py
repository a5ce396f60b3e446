"""Helpers for parsing CSV lines, normalizing category labels and quoting column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching iterative, which avoids a stack overflow on long fields.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA = rf"(?s)((?:{_QUOTED})?+[^,]*+),"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name, since names from file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes. Fields keep their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field if it is quoted; return null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(is_quoted, F.regexp_replace(unquoted, r'\\(["\\])', "$1"))
        .otherwise(field)
    )


def normalize_case(label: Column) -> Column:
    """Trim and uppercase a label."""
    return F.upper(F.trim(label))


def normalize_label(label: Column) -> Column:
    """Collapse horizontal whitespace, then trim and uppercase a label; return null if blank."""
    return F.nullif(normalize_case(F.regexp_replace(label, r"[ \t ]+", " ")), F.lit(""))
