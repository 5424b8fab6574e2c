"""Data-quality checks and descriptive churn analysis."""
