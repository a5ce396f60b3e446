"""The three storage layouts for a stage's published counts.

- *Keyed*: Hive-style folders, ``insert_date=2021-05-23``, which Spark and most engines can prune.
- *Bare*: folders like ``2021-05-23``, with the date stored in the files. Common in legacy stages.
- *Versioned*: files are immutable and each date is replaced atomically, so in-flight reads can
  always complete while any number of runs publish concurrently.

All loan jobs publish and read through these classes, so they work on a stage of any layout.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.lake import Lake
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources.catalog import register_external_table, register_partitions
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import (
    Layout,
    date_folder,
    parse_folder_dates,
    list_stored_dates,
)
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.versioned import VersionedTable
from lakemetrics.sources.writers import (
    overwrite_bare_date_folders,
    overwrite_date_partitions,
)


def _repartition_by_date(counts: DataFrame, date_type: str) -> DataFrame:
    # The data is small and file creation dominates the runtime, so spread dates across all cores.
    n_partitions = counts.sparkSession.sparkContext.defaultParallelism
    typed = counts.withColumn("insert_date", F.col("insert_date").cast(date_type))
    repartitioned = typed.repartition(n_partitions, "insert_date")
    return repartitioned.sortWithinPartitions("insert_date", "loan_category")


def publish_counts(
    counts: DataFrame, root: str, dates: Iterable[DateLike] = ()
) -> None:
    """Overwrite each date in ``counts`` with one file sorted by category; clear other ``dates``."""
    overwrite_date_partitions(_repartition_by_date(counts, "date"), root, dates)


@dataclass(frozen=True)
class KeyedStage:
    """A stage of ``insert_date=`` folders, served by a partitioned table."""

    spark: SparkSession
    lake: Lake

    layout = Layout.KEYED

    def dates(self) -> list[date]:
        """List published dates in ascending order, including cleared ones, without reading data."""
        return list_stored_dates(self.spark, self.lake.stage_tracker, self.layout)

    def read(self) -> DataFrame:
        """Read the published counts, with ``insert_date`` as a string."""
        root = self.lake.stage_tracker
        dates = None if Folder(self.spark, root).exists() else []
        return scan_parquet_history(self.spark, root, LOAN_TRACKER, self.layout, dates)

    def replace(self, counts: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the dates present in ``counts``, and clear the other ``dates``."""
        publish_counts(counts, self.lake.stage_tracker, dates)

    def define_table(self, name: str) -> None:
        """Create or replace an external table over all dates."""
        root = self.lake.stage_tracker
        register_external_table(
            self.spark, name, LOAN_TRACKER, "parquet", root, ["insert_date"]
        )

    def show_dates(self, name: str, dates: Sequence[date]) -> None:
        """Update the catalog so that newly written dates are visible in the table."""
        folders = {day: date_folder(self.lake.stage_tracker, day) for day in dates}
        register_partitions(self.spark, name, folders)


class BareStage(KeyedStage):
    """A stage of folders named by date only. Every query of its table lists all folders."""

    layout = Layout.BARE

    def replace(self, counts: DataFrame, dates: Sequence[date]) -> None:
        df = _repartition_by_date(counts.select(LOAN_TRACKER.names), "string")
        overwrite_bare_date_folders(
            df, self.lake.stage_tracker, self.lake.retired, dates
        )

    def define_table(self, name: str) -> None:
        root = self.lake.stage_tracker
        options = {"recursiveFileLookup": "true"}
        register_external_table(
            self.spark, name, LOAN_TRACKER, "parquet", root, options=options
        )

    def show_dates(self, name: str, dates: Sequence[date]) -> None:
        self.spark.catalog.refreshTable(name)


class VersionedStage(KeyedStage):
    """A stage whose dates are replaced atomically. Table partitions point to version folders."""

    @property
    def table(self) -> VersionedTable:
        """The underlying versioned table, e.g. for listing versions that can be expired."""
        return VersionedTable(
            self.spark, self.lake.stage_tracker, LOAN_TRACKER, "insert_date"
        )

    def dates(self) -> list[date]:
        return sorted(map(as_date, self.table.folders()))

    def read(self) -> DataFrame:
        return self.table.read()

    def replace(self, counts: DataFrame, dates: Sequence[date]) -> None:
        self.table.replace(counts, dates)

    def define_table(self, name: str) -> None:
        register_external_table(
            self.spark,
            name,
            LOAN_TRACKER,
            "parquet",
            self._empty_folder,
            ["insert_date"],
        )
        register_partitions(self.spark, name, self._locations())

    def show_dates(self, name: str, dates: Sequence[date]) -> None:
        changed = {
            day: folder for day, folder in self._locations().items() if day in dates
        }
        register_partitions(self.spark, name, changed, relocate=True)

    @property
    def _empty_folder(self) -> str:
        return f"{self.lake.stage_tracker}/empty"

    def _locations(self) -> dict[date, str]:
        return {
            as_date(d): path or self._empty_folder
            for d, path in self.table.folders().items()
        }


STAGE_CLASSES = {"keyed": KeyedStage, "bare": BareStage, "versioned": VersionedStage}


def open_stage(spark: SparkSession, lake: Lake) -> KeyedStage:
    """Open the stage, detecting its layout from its folders or defaulting to ``lake.stage_layout``.

    A stage with mixed layouts is rejected, since no single table could expose all its dates.
    """
    names = Folder(spark, lake.stage_tracker).names()
    detected = [layout.value for layout in Layout if parse_folder_dates(names, layout)]
    detected += ["versioned"] if "versions" in names else []
    if len(detected) > 1:
        raise ValueError(
            f"{lake.stage_tracker} mixes {' and '.join(detected)} folders; migrate it"
        )
    return STAGE_CLASSES[detected[0] if detected else lake.stage_layout](spark, lake)
