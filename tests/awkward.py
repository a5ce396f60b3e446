"""Small data folders full of awkward rows. All values, the damaged ones too, are made up for tests.

Rows are drawn from short lists, so that nulls, repeats, ties and conflicts are the rule.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType

from lakemetrics import schemas
from tests.builders import make_numbered_lines

SCHEMAS = {
    "loan_snapshots": schemas.LOAN_SNAPSHOTS,
    "loan_extract": schemas.build_schema(
        **dict.fromkeys(schemas.LOAN_EXTRACT.names, StringType())
    ),
    "loan_csv_lines": schemas.FILE_LINES,
    "user_purchase": schemas.PURCHASES,
    "purchase_text_lines": schemas.FILE_LINES,
    "classified_movie_review": schemas.REVIEWS,
}

# The dates have gaps, and cross the ends of weeks, of months and of a block of day masks.
OFFSETS = (0, 1, 2, 3, 8, 9, 15, 20, 21, 28, 33, 41, 47, 50, 60)
DAYS = [date(2021, 5, 23) + timedelta(offset) for offset in OFFSETS]
CATEGORIES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "HOME",
        "HOME",
        "home",
        " HOME",
        "HOME\xa0",
        "HO  ME",
        "HO\tME",
    ),
    *("HOSE", "CAR, USED", 'FLEXI "PLUS"', "#1", "A\\", "設備", "📎", "ｚ", "É", "É"),
    *("📎" * 100, "W" * 101),
]
INTEGERS = [
    *("1", "2", "7", "007", "+3", "-2", "0", "17.0", " 4", "4\t", "", "x", "٣", "1e3"),
    *("2147483647", "2147483648", "9223372036854775807", "9223372036854775808"),
]
DECIMALS = [
    *(
        "1",
        "2.5",
        "1.2345",
        "-1.2345",
        "0.005",
        "999.995",
        "99999.9994",
        "99999.9995",
        "+7.10",
    ),
    *(".5", "5.", "1e2", "NaN", "7.5%", " 3.5 ", "", "999999999999.995", "1" * 45),
]
DATES = [
    " 2021-05-24 ",
    "2021-02-30",
    "24/05/2021",
    "2021-5-24",
    "2021",
    "0000-01-01",
    "",
    "today",
]
TIMES = [
    *(
        "2021-05-23 10:00:00",
        "2021-05-23 10:59:59.999999",
        "2021-05-23 11:00:00",
        "2021-05-24",
    ),
    *(
        "2021-06-07 23:59",
        "2021-06-30T08:00:00",
        "1969-12-31 23:30:00",
        "2099-01-01 00:00:00",
    ),
    # These fall into the hour that summer time skips in America and in Europe.
    *("2021-03-14 02:30:00", "2021-03-28 02:30:00"),
]


def _generate_snapshots(pick: Callable) -> list[tuple]:
    amounts = [
        None,
        *map(Decimal, ("0.00", "-12.50", "10.00", "10.00", "999999999999.99")),
    ]
    rows = [
        (
            pick([None, -1, 2**62, *range(40)]),
            pick([None, -5, *range(1, 8), pick(range(8, 400))]),
            pick([pick(CATEGORIES), "HOME", None]),
            pick([None, "", "North", "North ", 'a,"b"']),
            pick(amounts),
            pick([None, date(2020, 2, 29), date(1500, 1, 1)]),
            pick(DAYS[:-2]),
        )
        for _ in range(500)
    ]
    for loan_id in [*range(100, 135)] * 2:
        rows.append(
            (loan_id, pick(range(500, 590)), "AUTO", None, None, None, pick(DAYS[:9]))
        )
    stale_copy = [
        (*row[:-1], DAYS[-3] + timedelta(1)) for row in rows if row[-1] == DAYS[-3]
    ]
    date_without_ids = [(None, 999, "HOME", None, None, None, DAYS[-2])] * 2
    doubled_date = [(*row[:-1], DAYS[-1]) for row in rows[:60] * 2]
    return rows + stale_copy + date_without_ids + doubled_date


def _generate_extract(pick: Callable) -> list[tuple]:
    whole = [None, "10", "20", *INTEGERS]
    decimals = [None, "1,000.00", *DECIMALS]
    remarks = [None, "", "  ", 'say "no", \\ twice\\', '\\"', "r" * 10_000]
    dates = [None, "2020-02-29", *DATES]
    pools = (
        whole,
        whole,
        CATEGORIES,
        CATEGORIES,
        decimals,
        dates,
        whole,
        decimals,
        remarks,
    )
    rows = [tuple(map(pick, pools)) for _ in range(300)]
    return rows + rows[:20] + [(None,) * len(pools)] * 2


def format_csv_field(value: str | None) -> str:
    """A value as the loan source writes it."""
    if value is None:
        return ""
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"' if value == "" or "," in value or '"' in value else value


def _generate_loan_lines(pick: Callable) -> list[tuple]:
    plain = "loan_id,loan_category,amount"
    shouted = 'LOAN_CATEGORY,"Branch",remarks,opened_on'
    doubled = "customerid,loan_category,loan_category,,extra"

    def record() -> str:
        return ",".join(
            format_csv_field(pick(CATEGORIES)) for _ in range(pick(range(7)))
        )

    def file(day: date, hour: int, header: str | None) -> tuple:
        return day, hour, [header, *(record() for _ in range(30)), plain]

    headers = [plain, shouted, doubled, "", None]
    return make_numbered_lines(
        *(file(DAYS[0], 1, plain), file(DAYS[0], 1, plain), file(DAYS[0], 9, shouted)),
        *(file(DAYS[1], 1, doubled), file(DAYS[1], 1, None)),
        *(file(DAYS[2], 1, "loan_id, loan_category"), (DAYS[2], 99, [shouted])),
        *(
            file(DAYS[3], 1, plain),
            file(DAYS[3], 1, shouted),
            file(DAYS[3], 2, shouted),
        ),
        *(file(pick(DAYS[4:8]), pick([1, 2]), pick(headers)) for _ in range(9)),
    )


def _generate_purchases(pick: Callable) -> list[tuple]:
    rows = [
        (
            pick([None, "", "i1 ", *(f"i{n}" for n in range(25))]),
            pick([None, "", "a", "A", "ｚ", "📎", *(f"p{n}" for n in range(8))]),
            pick([None, "", "mug", 'tall, "red"']),
            pick([None, 0, 1, 1, 2, 3, -1, -2, 2**31 - 1, -(2**31)]),
            pick([None, *map(datetime.fromisoformat, TIMES)]),
            pick(
                [
                    None,
                    *map(Decimal, ("0.000", "1.500", "0.250", "-2.000", "99999.999")),
                ]
            ),
            pick([None, None, -5, *range(1, 8), pick(range(8, 30))]),
            pick([None, "", "Velmora", "velmora"]),
            pick(DAYS),
        )
        for _ in range(700)
    ]
    delivered_again = [(*row[:-1], pick(DAYS)) for row in rows[:90]]
    return rows + rows[:30] + delivered_again + [(*[None] * 8, DAYS[0])]


def _generate_purchase_lines(pick: Callable) -> list[tuple]:
    good = ["i1", "a", "mug", "2", "2021-05-23 10:00:00", "1.5", "7", "Velmora"]
    times = ["2021-05-23 24:00:00", *TIMES, *DATES]
    texts = [
        "",
        " x ",
        "#1",
        '"open',
        '"a,b"',
        "b\\",
        "📎" * 10,
        "w" * 11,
        "w" * 21,
        "w" * 1001,
    ]
    pools = (texts, texts, texts, INTEGERS, times, DECIMALS, INTEGERS, texts)
    header = ",".join(schemas.PURCHASE_FIELDS.names)

    def line() -> str:
        fields = [pick([field] * 4 + [pick(pool)]) for field, pool in zip(good, pools)]
        return ",".join([*fields, "extra"][: pick([8] * 12 + [0, 1, 5, 9])])

    def file() -> tuple:
        lines = [line() for _ in range(60)] + [
            header,
            "",
            "   ",
            ",,,,,,,",
            "\t",
            " \t\x01",
        ]
        lines += [",".join([*good[:5], price, *good[6:]]) for price in ("1e3", ".5")]
        return pick(DAYS[:4]), 1, [pick([header, "", None]), *lines]

    return make_numbered_lines(*(file() for _ in range(8)), (DAYS[5], 1, [header]))


def _generate_reviews(pick: Callable) -> list[tuple]:
    customers = [None, " 5 ", "6", "3", "9" * 18, "9" * 19, "7\n", *INTEGERS]
    dates = [None, "2021-08-01", *DATES, *map(str, DAYS), *map(str, DAYS[:4])]
    return [
        (pick(customers), pick([True, False, None]), pick(dates)) for _ in range(900)
    ]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write a data folder with the given rows. Tables that are not named are empty."""
    for name, declared in SCHEMAS.items():
        schema = to_arrow_schema(schemas.replace_varchar_with_string(declared))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    pick = random.Random(seed).choice
    return write_tables(
        folder,
        loan_snapshots=_generate_snapshots(pick),
        loan_extract=_generate_extract(pick),
        loan_csv_lines=_generate_loan_lines(pick),
        user_purchase=_generate_purchases(pick),
        purchase_text_lines=_generate_purchase_lines(pick),
        classified_movie_review=_generate_reviews(pick),
    )
