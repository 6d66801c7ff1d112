"""Queries that ingest raw logs into tables."""
