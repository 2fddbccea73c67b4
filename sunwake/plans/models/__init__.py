"""Queries that fit models to fleet data."""
