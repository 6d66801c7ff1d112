"""Queries that build and search retrieval indexes."""
