"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and archiving.

Operators take DataFrames and read only their documented columns, so other columns may have any
name. Nothing else in the library depends on this package.
"""
