"""Structured Streaming versions of the ingestion and monitoring jobs.

Each ``start_*`` function takes streaming DataFrames from any source and returns the running query.
Restarting a query with the same output neither loses nor duplicates rows.
"""
