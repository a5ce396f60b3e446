"""Idempotent writers that overwrite whole date partitions, so reruns never create duplicates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.functions.parsing import is_string_type
from lakemetrics.functions.text import quote_identifier
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout
from lakemetrics.sources.scratch import make_unique_name


def _reject_line_breaks(df: DataFrame) -> DataFrame:
    """Fail on values containing a line break, which readers would treat as a record delimiter."""
    validated = {}
    for name in (field.name for field in df.schema if is_string_type(field.dataType)):
        text = F.col(quote_identifier(name))
        error = F.raise_error(
            f"a value in column {name} has a line break; store it as Parquet"
        )
        validated[name] = F.when(
            text.contains("\n") | text.contains("\r"), error
        ).otherwise(text)
    return df.withColumns(validated)


def _build_overwrite_writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    output_df = _reject_line_breaks(df) if fmt == "csv" else df
    writer = (
        output_df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if fmt != "csv":
        return writer
    return writer.options(
        header=True,
        # By default the writer trims whitespace, which would turn " HOME" into "HOME".
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # Unquoted, a record with a single empty field is a blank line, which readers skip.
        quoteAll=len(df.drop("insert_date").columns) == 1,
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    _build_overwrite_writer(df, "parquet").partitionBy(*partition_by).save(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row, preserving every character."""
    _build_overwrite_writer(df, "csv").partitionBy(*partition_by).save(path)


def cluster_by_date(df: DataFrame, column: str = "insert_date") -> DataFrame:
    """Rebalance rows by date to avoid small files. Skewed dates are split across multiple tasks.

    The shuffle is worthwhile after a step that spreads each date across all tasks. Source files
    already arrive grouped by date, so they are copied without it.
    """
    return df.hint("rebalance", column)


def overwrite_date_partitions(
    df: DataFrame,
    root: str,
    dates: Iterable[DateLike] = (),
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Overwrite every ``insert_date`` partition in ``df`` in one write, keeping all other dates.

    New files are staged first, so a job that fails while computing changes nothing. Any of
    ``dates`` with no rows in ``df`` is overwritten with a zero-row file.
    """
    names = [Layout.KEYED.folder_name(day) for day in dates]
    replace_folders(df, root, ["insert_date"], names, fmt, **options)


def replace_folders(
    df: DataFrame,
    root: str,
    by: Sequence[str],
    names: Iterable[str],
    fmt: str,
    **options: str,
) -> None:
    """Overwrite the ``by`` partitions present in ``df`` and truncate any others in ``names``."""
    folder = Folder(df.sparkSession, root)
    first_files = {name: folder.first_name(name) for name in names}

    writer = _build_overwrite_writer(df, fmt).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*by).save(root)

    # File names are unique per write, so a partition with the same first file received no rows.
    for name, first_file in first_files.items():
        if folder.first_name(name) == first_file:
            empty_df = df.drop(*by).limit(0)
            _build_overwrite_writer(empty_df, fmt).options(**options).save(
                f"{folder.path}/{name}"
            )


def _overwrite_date_partition(
    df: DataFrame, root: str, run_date: DateLike, fmt: str
) -> None:
    day = as_date(run_date)
    overwrite_date_partitions(
        df.withColumn("insert_date", F.lit(day)), root, [day], fmt
    )


def land_snapshot(
    df: DataFrame, root: str, run_date: DateLike, fmt: str = "csv"
) -> None:
    """Write a full extract to the raw zone, overwriting the partition for its run date.

    Values are preserved, except that CSV cannot distinguish "" from null. No shuffle is needed.
    """
    _overwrite_date_partition(df, root, run_date, fmt)


def land_snapshots(
    df: DataFrame, root: str, dates: Iterable[DateLike] = (), fmt: str = "csv"
) -> None:
    """Write snapshots for multiple dates to the raw zone, overwriting their partitions.

    Any of ``dates`` with no rows in ``df`` is written as an empty snapshot.
    """
    overwrite_date_partitions(df, root, dates, fmt)


def land_text(lines_df: DataFrame, root: str, header: str) -> None:
    """Write (insert_date, line_text) rows verbatim as text files partitioned by date.

    Each task writes its own files, and every file begins with ``header``. Empty lines, which
    every reader would skip, are dropped.
    """
    # Only the CSV writer can add a header to each file, so write one column aliased to the header.
    # To prevent quoting, use a separator absent from the data and no quote or comment character.
    csv_options = {
        "sep": make_unique_name("\x1f"),
        "comment": "\0",
        "emptyValue": "",
        "escapeQuotes": "false",
        "quoteAll": "false",
        "quote": "",
    }
    text_df = lines_df.select("insert_date", F.col("line_text").alias(header))
    overwrite_date_partitions(text_df, root, fmt="csv", **csv_options)


def publish_partition(df: DataFrame, root: str, run_date: DateLike) -> None:
    """Overwrite the run date's partition with ``df`` as Parquet. An empty result truncates it."""
    _overwrite_date_partition(df, root, run_date, "parquet")


def overwrite_bare_date_folders(
    df: DataFrame, root: str, archive_root: str, dates: Iterable[DateLike] = ()
) -> None:
    """Like ``overwrite_date_partitions``, but for directories named YYYY-MM-DD.

    ``insert_date`` is stored in the files, for readers without partition discovery. Spark cannot
    write this layout, so directories are staged and renamed. Old ones move to ``archive_root``.
    """
    spark = df.sparkSession
    folder = Folder(spark, root)
    archive = Folder(spark, f"{archive_root}/{make_unique_name('replaced')}")
    with folder.staging() as staging:
        staging_df = df.withColumn("day", F.col("insert_date"))
        staging_df.write.partitionBy("day").parquet(f"{folder.path}/{staging}")
        for day in dates:
            Folder(spark, f"{folder.path}/{staging}/day={as_date(day)}").create()
        for name in folder.names(staging):
            day = name.removeprefix("day=")
            if folder.has(day):
                folder.move(day, day, into=archive)
            folder.move(f"{staging}/{name}", day)
