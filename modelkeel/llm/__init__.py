"""Operators that turn raw text into training data for language models.

They build on the library's shared helpers; no other part of the library imports them.

Operators that annotate documents return every input row, including duplicates, with their results
as additional columns. A result column overwrites an input column of the same name, and all other
columns pass through regardless of name. Null text is treated as an empty string.
"""
