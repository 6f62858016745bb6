"""Structured Streaming versions of the report and archive jobs."""
