"""Continuous versions of the enrichment, on Structured Streaming."""
