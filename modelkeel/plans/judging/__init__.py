"""Queries that evaluate generated answers using judge ratings."""
