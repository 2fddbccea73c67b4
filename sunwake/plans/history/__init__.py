"""Queries that load, maintain and read the history table."""
