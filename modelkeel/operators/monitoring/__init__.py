"""Operators that compare production data (the target) with training data (the baseline)."""
