"""Readers and writers for tables, ordered record files, logs, databases and reports."""
