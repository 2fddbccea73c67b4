"""Queries on JSON catalogs and requests."""
