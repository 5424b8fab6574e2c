"""Hypothesis settings for the corpus operator tests."""

from hypothesis import settings

# Disable deadlines: a busy Spark session in the same process makes per-example timing unreliable.
settings.register_profile("beside_spark", deadline=None, derandomize=True)
settings.load_profile("beside_spark")
