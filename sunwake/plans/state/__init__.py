"""Queries on the latest state."""
