"""Queries on CSV logs."""
