"""Readers and writers: Parquet tables, corpus text and sequence files,
stage files and the knowledge-base text layout."""
