"""A versioned Parquet table with atomic partition overwrites.

Overwriting a directory deletes the old files before the new ones are in place. A concurrent reader
can see missing data, and a merge that fails midway loses the existing rows. Here every write
goes to a new directory and becomes visible only when a small commit file references it::

    <root>/versions/<version>/period=<YYYY-MM-DD>/part-*.parquet
    <root>/commits/<number>-<label>.json

Files are never overwritten or deleted, so in-flight queries can always finish.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemetrics.functions.dates import period_start
from lakemetrics.schemas import replace_varchar_with_string
from lakemetrics.sources.files import Folder
from lakemetrics.sources.scratch import make_unique_name
from lakemetrics.sources.writers import cluster_by_date

_WHOLE_TABLE = "all"


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned into periods of ``date_column``, each of which is replaced atomically.

    ``grain`` is day, week or month. Without a date column the whole table is one period.
    Concurrent writers may replace different periods. Writes to the same period are
    last-write-wins, so a read-modify-write job must be the only writer of its periods.
    """

    spark: SparkSession
    root: str
    schema: StructType
    date_column: str | None = None
    grain: str = "day"

    def periods_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
        return [period for (period,) in df.select(self._period()).distinct().collect()]

    def read(self, periods: Iterable[date | str] | None = None) -> DataFrame:
        """Read the committed rows, optionally only for the periods with the given start dates."""
        return self._read(self._commit_names(), periods)

    def folders(self) -> dict[str, str | None]:
        """Map each committed period to its directory, or to None if the period was truncated."""
        return self._folders(self._commit_names())

    def replace(
        self,
        df: DataFrame,
        periods: Iterable[date | str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the periods present in ``df`` and truncate any others listed in ``periods``.

        ``label`` identifies the commit, so that ``has_applied`` can detect a replay.
        """
        folders = self._write(df, periods)
        self._commit(self._commit_names(), folders, label or make_unique_name("change"))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> list[str]:
        """Merge ``df`` with the existing rows of its periods and return the affected periods.

        Nothing is written if ``label`` is already committed. The commit log is listed only once.
        """
        commits = self._commit_names()
        periods = self.periods_in(df)
        if not _has_label(commits, label):
            merged_df = merge_fn(df.unionByName(self._read(commits, periods)))
            self._commit(commits, self._write(merged_df, ()), label)
        return periods

    def has_applied(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return _has_label(self._commit_names(), label)

    def commit_count(self) -> int:
        """Return the number of commits."""
        return len(self._commit_names())

    def unused_folders(self) -> list[str]:
        """List the directories that were superseded or never committed.

        They are safe to delete once no writes or queries on older versions are running.
        """
        in_use = {
            entry["folder"] for entry in self._current(self._commit_names()).values()
        }
        versions = self._folder("versions")
        return sorted(
            f"{versions.path}/{version}/{name}"
            for version in versions.names()
            for name in versions.names(version)
            if f"{version}/{name}" not in in_use
        )

    def _folders(self, commits: list[str]) -> dict[str, str | None]:
        return {
            period: entry["folder"] and f"{self.root}/versions/{entry['folder']}"
            for period, entry in self._current(commits).items()
        }

    def _read(
        self, commits: list[str], periods: Iterable[date | str] | None
    ) -> DataFrame:
        folders = self._folders(commits)
        selected_periods = (
            folders.keys() if periods is None else folders.keys() & map(str, periods)
        )
        paths = filter(None, (folders[period] for period in sorted(selected_periods)))
        reader = self.spark.read.schema(replace_varchar_with_string(self.schema))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _write(
        self, df: DataFrame, periods: Iterable[date | str]
    ) -> dict[str, str | None]:
        """Write a new version and return each period's directory, or None if it has no rows."""
        version = make_unique_name("version")
        typed_df = df.select(self.schema.names).to(
            replace_varchar_with_string(self.schema)
        )
        df = typed_df.select("*", self._period())
        if self.date_column is None:
            periods = [_WHOLE_TABLE]
        else:
            df = cluster_by_date(df, "period")
        df.write.partitionBy("period").parquet(f"{self.root}/versions/{version}")

        folders: dict[str, str | None] = dict.fromkeys(map(str, periods))
        for name in self._folder("versions").names(version):
            folders[name.removeprefix("period=")] = f"{version}/{name}"
        return folders

    def _commit(
        self, commits: list[str], folders: dict[str, str | None], label: str
    ) -> None:
        commit = f"{len(commits):010d}-{_label_file_name(label)}"
        changes = {
            period: {"commit": commit, "folder": path}
            for period, path in folders.items()
        }
        self._folder("commits").write_json(commit, self._current(commits) | changes)

    def _period(self) -> Column:
        if self.date_column is None:
            return F.lit(_WHOLE_TABLE).alias("period")
        start = period_start(F.col(self.date_column).cast("date"), self.grain).cast(
            "string"
        )
        return F.coalesce(
            start, F.raise_error(f"a row has no {self.date_column}")
        ).alias("period")

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def _commit_names(self) -> list[str]:
        return self._folder("commits").names()

    def _current(self, commit_names: list[str]) -> dict[str, dict]:
        """Map each period to its latest commit and the directory that commit references.

        Each commit stores the full table state visible to its writer and is numbered by how many
        commits that writer saw. If its number equals its index in the log, it covers all earlier
        commits and the scan can stop. Without concurrent writes, only the latest commit is read.
        """
        commit_log, state = self._folder("commits"), {}
        for index, name in reversed(list(enumerate(commit_names))):
            for period, entry in commit_log.read_json(name).items():
                if period not in state or entry["commit"] > state[period]["commit"]:
                    state[period] = entry
            if int(name.partition("-")[0]) == index:
                break
        return state


def _has_label(commits: list[str], label: str) -> bool:
    return any(name.partition("-")[2] == _label_file_name(label) for name in commits)


def _label_file_name(label: str) -> str:
    return f"{quote(label, safe='')}.json"
