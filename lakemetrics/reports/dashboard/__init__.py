"""Queries for the loan dashboard's charts and tables."""
