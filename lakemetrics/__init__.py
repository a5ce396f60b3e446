"""PySpark jobs for daily loan snapshot and customer metrics on a data lake."""

from lakemetrics.lake import Lake

__all__ = ["Lake"]
