"""Dataset paths and table names for a data lake."""

from dataclasses import dataclass

RAW_FORMATS = ("csv", "parquet")
STAGE_LAYOUTS = ("keyed", "bare", "versioned")


@dataclass(frozen=True)
class Lake:
    """Directory layout and catalog namespace of a data lake.

    ``root`` is any Hadoop-compatible path or URI. ``raw_format`` is the file format of raw loan
    snapshots: CSV with a header, or Parquet for typed sources. ``stage_layout`` is the layout used
    for a new stage (see ``plans.stage``); an existing stage keeps its current layout.
    """

    root: str
    namespace: str = "lake"
    raw_format: str = "csv"
    stage_layout: str = "keyed"

    def __post_init__(self) -> None:
        if not self.root.strip("/ "):
            raise ValueError("the lake root must name a folder")
        if self.raw_format not in RAW_FORMATS:
            raise ValueError(
                f"raw_format must be one of {RAW_FORMATS}, not {self.raw_format!r}"
            )
        if self.stage_layout not in STAGE_LAYOUTS:
            raise ValueError(f"stage_layout must be one of {STAGE_LAYOUTS}")

    def folder(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    def table(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    @property
    def raw_loans(self) -> str:
        """Path to the full loan snapshots as received, partitioned by run date."""
        return self.folder("raw/loan_tracker")

    @property
    def raw_uploads(self) -> str:
        """Path to the unmodified lines of the latest loan upload for each run date."""
        return self.folder("raw/loan_uploads")

    @property
    def archived_loans(self) -> str:
        """Path to archived loan snapshots (original text as Parquet), partitioned by run date."""
        return self.folder("archive/loan_tracker")

    @property
    def change_feed(self) -> str:
        """Path to each snapshot's loan inserts, updates and deletes, partitioned by run date."""
        return self.folder("typed/loan_changes")

    @property
    def stage_tracker(self) -> str:
        """Path to the published category counts, partitioned by run date."""
        return self.folder("stage/loan_tracker")

    @property
    def stage_purchases(self) -> str:
        """Path to purchase text files with header rows, partitioned by delivery date."""
        return self.folder("stage/user_purchase")

    @property
    def stage_reviews(self) -> str:
        """Path to classified reviews as Parquet, in arbitrarily nested directories."""
        return self.folder("stage/movie_review")

    @property
    def typed_purchases(self) -> str:
        """Path to purchases as typed Parquet, partitioned by delivery date."""
        return self.folder("typed/user_purchase")

    @property
    def tracker_misfits(self) -> str:
        """Path to quarantined category counts that violate the serving table's schema."""
        return self.folder("quarantine/loan_tracker")

    @property
    def rejected_purchases(self) -> str:
        """Path to purchase lines that failed type or length validation, with rejection reasons."""
        return self.folder("quarantine/user_purchase")

    @property
    def ledger(self) -> str:
        """Path to the log of all loan job runs and the dates they published."""
        return self.folder("ledger/catch_up")

    @property
    def retired(self) -> str:
        """Path to directories removed from their zones. They are never read and safe to expire."""
        return self.folder("retired")

    @property
    def erasure_drafts(self) -> str:
        """Path where an erasure stages cleaned rows before replacing the original directories."""
        return self.folder("erasure")

    @property
    def warehouse(self) -> str:
        """Path to the namespace's managed tables."""
        return self.folder("warehouse")
