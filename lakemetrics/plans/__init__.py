"""Batch jobs that modify the lake or its tables. All are safe to rerun."""
