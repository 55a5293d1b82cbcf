"""Readers and writers: Parquet tables, CSV, text corpora, JSON replies, model tables."""

from newslens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
