"""Shared column expressions and argument validators. None of them triggers a Spark job."""
