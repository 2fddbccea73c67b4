"""Queries on drives, energy and positions."""
