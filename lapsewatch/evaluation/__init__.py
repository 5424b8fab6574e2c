"""Evaluation metrics for churn scores.

These functions take long-format data with a non-null ``score`` and the 0/1 target, and evaluate all
models, splits or slices in the same pass, using the grouping columns to distinguish them.
"""
