"""Structured Streaming versions of the ingest and live price reports."""
