"""Queries on the health of signals, sensors and links."""
