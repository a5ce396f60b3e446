"""Reader for CSV snapshots across multiple dates, parsing each file with its own header."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.text import is_blank
from lakemetrics.operators.calendar import distinct_dates
from lakemetrics.operators.uploads import extract_fields_by_name, parse_header
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, date_folder, list_stored_dates
from lakemetrics.sources.lines import scan_headed_lines
from lakemetrics.sources.scratch import materialize


class CsvSnapshots:
    """CSV snapshots for the given dates. Dates without a ``KEYED`` folder fall back to ``BARE``.

    Handles schema drift: a source may change its columns, their order or their case at any time.
    All headers are read in one Spark job, regardless of the number of dates and files, and each
    line is then joined to its file's header.
    """

    def __init__(self, spark: SparkSession, root: str, dates: Sequence[date]) -> None:
        keyed_dates = set(list_stored_dates(spark, root))
        paths = [
            date_folder(root, d, Layout.KEYED if d in keyed_dates else Layout.BARE)
            for d in dates
        ]
        self._lines = scan_headed_lines(spark, paths)

        depth = (
            urlsplit(Folder(spark, root).uri(), allow_fragments=False).path.count("/")
            + 1
        )
        partition_name = F.split(F.parse_url("path", F.lit("PATH")), "/")[depth]
        insert_date = (
            F.substring_index(partition_name, "=", -1).cast("date").alias("insert_date")
        )
        headers = self._lines.filter("is_header").withColumnRenamed(
            "line_text", "header"
        )
        self._headers = materialize(headers.select("file_id", insert_date, "header"))

    def columns(self) -> list[str]:
        """Return the sorted union of lowercase header column names, excluding ``insert_date``."""
        names = (
            self._headers.select(F.explode(parse_header(F.col("header"))))
            .dropna()
            .distinct()
        )
        return sorted(name for (name,) in names.collect() if name != "insert_date")

    def dates_without(self, column: str) -> list[date]:
        """Return the dates where ``column`` is missing from at least one file's header."""
        is_missing = F.array_position(parse_header(F.col("header")), column) == 0
        return distinct_dates(self._headers.filter(is_missing))

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return ``insert_date`` and the given columns, as strings, for non-blank data lines."""
        lines = self._lines.filter(~F.col("is_header") & ~is_blank(F.col("line_text")))
        return extract_fields_by_name(lines, self._headers, columns, ["insert_date"])
