"""Demand forecasting queries."""
