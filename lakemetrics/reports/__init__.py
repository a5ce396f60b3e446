"""Read-only reports over the data lake, organized by subject area."""
