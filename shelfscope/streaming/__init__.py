"""Structured Streaming jobs that update a store and its reports with exactly-once semantics."""
