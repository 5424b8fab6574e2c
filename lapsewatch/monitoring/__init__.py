"""Drift monitoring with the population stability index (PSI)."""
