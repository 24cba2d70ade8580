"""Readers that turn tables and raw files into documents, and writers for text output."""
