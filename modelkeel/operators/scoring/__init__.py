"""Operators for batch scoring against model endpoints and parsing the responses."""
