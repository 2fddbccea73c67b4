"""Queries that set up and inspect the two main tables."""
