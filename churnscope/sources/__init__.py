"""Readers and writers: stored tables, delimited/JSON files, raw log lines."""
