"""Text corpus preprocessing for LLM training: filtering, deduplication, search, tokenization and packing.

Operators take and return DataFrames. Those that add columns overwrite any of the same name and preserve the rest.
Nothing else in the library depends on this package.
"""
