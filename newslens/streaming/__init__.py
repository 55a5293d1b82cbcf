"""Structured Streaming jobs: article ingest, daily outlet counts, page-view merge."""
