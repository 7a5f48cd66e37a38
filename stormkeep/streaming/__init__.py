"""Structured Streaming: landing decisions and ingestion of landed releases."""
