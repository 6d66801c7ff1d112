"""Queries that score tables and process endpoint responses."""
