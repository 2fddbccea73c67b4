"""Queries that enrich or generate records."""
