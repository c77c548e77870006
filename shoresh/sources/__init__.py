"""Readers of the given tables, raw JSON parsing, and the versioned JSON-lines table store."""
