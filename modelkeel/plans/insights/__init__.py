"""Queries for model fairness, error analysis and causal inference."""
