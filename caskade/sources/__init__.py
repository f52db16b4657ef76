"""Readers: stored tables, delimited measurement files and request bodies."""
