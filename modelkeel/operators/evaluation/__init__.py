"""Operators for evaluating model outputs against ground truth."""
