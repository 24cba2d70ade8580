"""Structured Streaming jobs that keep indexes, tables and search results up to date."""
