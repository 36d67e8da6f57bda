"""Readers and writers: stored tables, catalog CSV, event JSON and bus messages."""
