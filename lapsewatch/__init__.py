"""Customer-retention analytics on Spark: churn features, models, actions and drift monitoring."""

__version__ = "0.1.0"
