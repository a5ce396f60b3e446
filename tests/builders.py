"""Helpers for building test DataFrames and input files."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemetrics import schemas

MAY_23, MAY_24, MAY_25, MAY_26 = (date(2021, 5, day) for day in range(23, 27))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df_schema = schemas.replace_varchar_with_string(declared_schema)
    records = [
        row if isinstance(row, dict) else dict(zip(df_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def make_loans_df(
    spark: SparkSession, *rows: tuple[date, int | None, str | None]
) -> DataFrame:
    """Snapshot rows from (insert_date, loan_id, loan_category)."""
    columns = ("insert_date", "loan_id", "loan_category")
    return make_df(
        spark, schemas.LOAN_SNAPSHOTS, [dict(zip(columns, row)) for row in rows]
    )


def make_numbered_lines(*files: tuple[date, int, list[str | None]]) -> list[tuple]:
    """Build numbered rows from one (date, upload hour, lines) tuple per file. None skips a line."""
    rows = []
    for file_id, (day, hour, lines) in enumerate(files):
        uploaded_at = datetime(day.year, day.month, day.day) + timedelta(hours=hour)
        numbered = enumerate(lines, start=1)
        rows += [
            (file_id, n, day, uploaded_at, line)
            for n, line in numbered
            if line is not None
        ]
    return rows


def make_file_lines_df(
    spark: SparkSession, *files: tuple[date, int, list[str | None]]
) -> DataFrame:
    return make_df(spark, schemas.FILE_LINES, make_numbered_lines(*files))


def write_file(path: Path | str, *lines: str) -> str:
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def read_all_files(root: Path | str) -> dict[Path, bytes]:
    """Read every file under ``root``, for asserting that a job did not modify the directory."""
    return {path: path.read_bytes() for path in Path(root).rglob("*") if path.is_file()}
