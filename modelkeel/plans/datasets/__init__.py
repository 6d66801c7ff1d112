"""Queries that prepare benchmark and fine-tuning data."""
