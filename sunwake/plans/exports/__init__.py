"""Queries that export records as text."""
