"""Structured Streaming jobs: keep counts, the knowledge base, validated
records and request reports current while files keep landing."""
