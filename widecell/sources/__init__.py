"""Readers for cell dumps, edit logs and catalog tables, and the table sinks."""
