"""Schemas, readers and writers for CSV source files, stored tables and reports."""
