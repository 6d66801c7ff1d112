"""Queries that monitor a credit model's features, outputs and accuracy."""
