"""Churn models and their feature preprocessing."""
