"""Data sources and sinks: datasets, log directories, stored tables and scratch space."""
