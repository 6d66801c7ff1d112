"""Fit Spark ML models on plain DataFrame columns, for use by the operators that explain data."""
