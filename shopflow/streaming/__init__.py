"""Structured Streaming: visit extraction and bucket metrics kept current."""
