"""Queries on the cost and health of model endpoints."""
