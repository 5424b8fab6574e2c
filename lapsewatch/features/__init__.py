"""The point-in-time feature table: one row per client and snapshot date."""
