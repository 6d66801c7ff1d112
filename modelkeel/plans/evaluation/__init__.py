"""Queries that evaluate model predictions against ground truth."""
