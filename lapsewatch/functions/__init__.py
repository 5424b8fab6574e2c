"""Column expressions and date arithmetic. Nothing in this package triggers a Spark job."""
