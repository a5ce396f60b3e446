"""Readers, writers and table definitions for any Hadoop-compatible file system."""
