"""Incremental jobs over the report feed, built on Structured Streaming."""
