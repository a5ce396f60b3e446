"""Conform DataFrames to a target schema's columns, types and varchar lengths."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VarcharType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.parsing import is_string_type, parse_text
from lakemetrics.functions.text import quote_identifier


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``DataQualityError`` if any column is missing. Case-insensitive, like Spark."""
    input_columns = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in input_columns]
    if missing:
        raise DataQualityError(
            f"the input lacks {missing}; its columns are {df.columns}"
        )


def fits_widths(schema: StructType) -> Column:
    """Return a predicate that is true when no varchar value exceeds its declared length."""
    within_limits = F.lit(True)
    for field in schema:
        if isinstance(field.dataType, VarcharType):
            value = F.col(quote_identifier(field.name))
            within_limits &= value.isNull() | (F.length(value) <= field.dataType.length)
    return within_limits


def conform_schema(
    df: DataFrame,
    schema: StructType,
    on_error: str = "raise",
    count_as: str | None = None,
) -> DataFrame:
    """Select the columns in ``schema`` and cast each to its declared type.

    Numbers and dates may be padded with spaces; strings are never trimmed or truncated. Empty
    values become null. Any other value that cannot be converted is invalid: it fails the job with
    an error naming the column (``on_error="raise"``) or becomes null (``"null"``). ``count_as``
    names an extra column holding the number of invalid values in each row.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    require_columns(df, schema.names)
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    conversions = []
    columns = []
    invalid_count = F.lit(0)
    for index, field in enumerate(schema):
        has_value, value = _convert(field, source_types[field.name.lower()])
        conversions += [
            has_value.alias(f"given_{index}"),
            value.alias(f"value_{index}"),
        ]
        value = F.col(f"value_{index}")
        is_invalid = F.col(f"given_{index}") & value.isNull()
        if on_error == "raise":
            message = f"a value in column {field.name} is not a {field.dataType.simpleString()}"
            value = F.when(is_invalid, F.raise_error(message)).otherwise(value)
        columns.append(value.alias(field.name))
        invalid_count += is_invalid.cast("int")
    if count_as is not None:
        columns.append(invalid_count.alias(count_as))
    return df.select(*conversions).select(*columns)


def _convert(field: StructField, source_type: DataType) -> tuple[Column, Column]:
    """Return whether the source field has a value, and the converted value (null on failure)."""
    source = F.col(quote_identifier(field.name))
    if is_string_type(field.dataType):
        text = source.cast("string")
    elif is_string_type(source_type):
        text = F.trim(source)
    else:
        return source.isNotNull(), source.try_cast(field.dataType)
    return source.isNotNull() & (text != ""), parse_text(text, field.dataType)
