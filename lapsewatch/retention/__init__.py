"""Churn risk segmentation, retention actions and A/B testing."""
