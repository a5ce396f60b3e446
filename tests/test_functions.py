"""Tests for column expressions and argument validation. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
    VarcharType,
)

from lakemetrics import Lake
from lakemetrics.functions.dates import as_date, as_date_range, hour_start
from lakemetrics.functions.parsing import parse_customer_id, parse_text
from lakemetrics.functions.text import (
    normalize_label,
    split_csv_line,
    unquote_csv_field,
)
from tests.awkward import format_csv_field
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def apply_column_function(spark, function, values, sql_type="string") -> dict:
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("value", function(F.col("value")))))


@pytest.mark.parametrize(
    "value",
    [
        None,
        "",
        "2024-13-01",
        "20210523",
        "2021-W21-1",
        "2021-05-23\n",
        datetime(2021, 5, 23),
    ],
)
def test_rejects_malformed_run_dates(value):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        as_date(value)


def test_date_range_rejects_start_after_end():
    assert as_date_range("2021-05-23", date(2021, 5, 23)) == (date(2021, 5, 23),) * 2
    with pytest.raises(ValueError, match="after the end"):
        as_date_range("2021-05-24", "2021-05-23")


@pytest.mark.parametrize("arguments", [[""], ["/"], ["folder", "lake", "json"]])
def test_lake_rejects_invalid_root_or_unsupported_format(arguments):
    with pytest.raises(ValueError):
        Lake(*arguments)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {"007": 7, "+3": 3, "-2": -2},
            ["17.0", " 4", "٣", "2147483648", "1\n"],
        ),
        (
            DecimalType(8, 3),
            {"1.2345": Decimal("1.235"), "-1.2345": Decimal("-1.235"), "2": Decimal(2)},
            ["100000", "99999.9995", "1e2", ".5", "5.", "NaN", "1,000"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)},
            ["2021-03-14", "2021-03-14T02:30:00", "2021-03-14 24:00:00"],
        ),
        (VarcharType(2), {"📎📎": "📎📎", " a": " a"}, ["abc", "a  "]),
    ],
)
def test_parse_text_requires_strict_format_for_type(spark, data_type, good, bad):
    expected = good | dict.fromkeys([None, "", *bad])
    assert (
        apply_column_function(spark, lambda text: parse_text(text, data_type), expected)
        == expected
    )


def test_parse_customer_id(spark):
    expected = {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["", "7.0", "+7", "0" * 19]
    )
    assert apply_column_function(spark, parse_customer_id, expected) == expected


def test_normalize_label_handles_unicode_case_and_whitespace(spark):
    expected = {
        " straße\t\xa0 neu": "STRASSE NEU",
        "crédit": "CRÉDIT",
        "i": "I",
        "\xa0": None,
    }
    assert apply_column_function(spark, normalize_label, expected) == expected


def test_hour_start_truncates_without_timezone_shift(spark):
    timestamps = [
        datetime(2021, 3, 14, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    expected = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert (
        apply_column_function(spark, hour_start, timestamps, "timestamp_ntz")
        == expected
    )


def parse_csv_line(line):
    return F.transform(split_csv_line(line), unquote_csv_field)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\📎', max_size=5), min_size=1, max_size=4), min_size=20
    )
)
def test_csv_fields_round_trip(spark, records):
    expected = {
        ",".join(map(format_csv_field, row)): [field or None for field in row]
        for row in records
    }
    assert apply_column_function(spark, parse_csv_line, expected) == expected


def test_long_quoted_field_is_parsed_in_full(spark):
    field = 'a,"' * 200_000
    [fields] = apply_column_function(
        spark, parse_csv_line, [f"1,{format_csv_field(field)},2"]
    ).values()
    assert fields == ["1", field, "2"]
