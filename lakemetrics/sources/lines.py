"""Text file readers that track each line's position in its source file.

Large files are read in parallel as input splits. Lines are numbered within each split, so no
file is ever collected, sorted or copied.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import DateLike, in_date_range
from lakemetrics.operators.joins import join_lookup
from lakemetrics.schemas import FILE_LINES
from lakemetrics.sources.files import Folder


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path")


def _split_offset() -> Column:
    return F.col("_metadata.file_block_start")


def _line_index_in_split() -> Column:
    """Return each line's zero-based index within its input split, for rows of a text scan.

    Spark has no expression that accesses the previous row without a shuffle, so this uses a
    vectorized UDF. Only each line's split ID is sent to Python; the text stays in the JVM.
    """

    def index_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, next_index = None, 0
        for split_ids in map(np.asarray, batches):
            positions = np.arange(len(split_ids))
            is_start = np.append(
                split_ids[0] != last_split_id, split_ids[1:] != split_ids[:-1]
            )
            indices = positions - np.maximum.accumulate(
                np.where(is_start, positions, -next_index)
            )
            last_split_id = split_ids[-1]
            next_index = indices[-1] + 1
            yield pa.array(indices)

    # Mark the UDF as nondeterministic so Spark does not push filters below it.
    line_index_udf = F.arrow_udf(index_lines, "bigint").asNondeterministic()
    return line_index_udf(F.xxhash64(_file_id(), _split_offset()))


def is_first_line() -> Column:
    """Flag the first line of each file. Must be selected directly from a text scan."""
    return (_line_index_in_split() == 0) & (_split_offset() == 0)


def scan_headed_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read files recursively, returning one (file_id, path, is_header, line_text) row per line."""
    text_df = spark.read.text(list(folders), recursiveFileLookup=True)
    lines = text_df.select(_file_id(), "_metadata.file_path", is_first_line(), "value")
    return lines.toDF("file_id", "path", "is_header", "line_text")


def scan_file_lines(
    spark: SparkSession,
    root: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    only_latest: bool = False,
) -> DataFrame:
    """One ``FILE_LINES`` row per line of the files in the ``insert_date=`` folders under ``root``.

    If dates are uploaded more than once, each upload has an ``uploaded_at=`` folder within its
    date, and ``only_latest`` picks the last by its name. Otherwise a date's files are one upload,
    timed at its midnight. ``file_id`` is the ``xxhash64`` of the file's URI.

    The lines of each piece are counted at once, to turn places in pieces into line numbers. So
    limit the dates with ``start`` and ``end`` rather than by filtering afterwards.
    """
    text_df = _scan_partitioned_text(spark, root, only_latest).filter(
        in_date_range(F.col("insert_date"), start, end)
    )
    keys = _file_id().alias("file_id"), _split_offset().alias("piece")
    running_total = F.sum("count").over(Window.partitionBy("file_id").orderBy("piece"))
    splits = (
        text_df.groupBy(*keys)
        .count()
        .withColumn("first", running_total - F.col("count") + 1)
    )
    lines = text_df.select("*", *keys, _line_index_in_split().alias("place"))
    return (
        join_lookup(lines, splits.drop("count"), ["file_id", "piece"])
        .withColumn("line_no", F.col("first") + F.col("place"))
        .select(FILE_LINES.names)
    )


def _scan_partitioned_text(
    spark: SparkSession, root: str, only_latest: bool
) -> DataFrame:
    """Read text lines, deriving ``insert_date`` and ``uploaded_at`` from partition paths."""
    columns = spark.read.text(root).columns
    schema_ddl = "line_text string, insert_date date"
    if "insert_date" not in columns:
        raise DataQualityError(f"{root} has no files in insert_date= folders")
    if "uploaded_at" not in columns:
        midnight = F.col("insert_date").cast("timestamp_ntz")
        return (
            spark.read.schema(schema_ddl).text(root).withColumn("uploaded_at", midnight)
        )

    folder, paths = Folder(spark, root), [root]
    if only_latest:
        latest = (
            f"{day}/{name}" for day in folder.names() for name in folder.names(day)[-1:]
        )
        paths = [f"{folder.path}/{upload}" for upload in latest]
    reader = spark.read.schema(f"{schema_ddl}, uploaded_at timestamp_ntz").option(
        "basePath", root
    )
    return reader.text(paths)
