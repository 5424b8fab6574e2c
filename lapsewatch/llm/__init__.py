"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

The operators take and return DataFrames; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
