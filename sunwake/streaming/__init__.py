"""Structured Streaming jobs. Each takes a stream, a store and a `Run`, and returns the started query."""
