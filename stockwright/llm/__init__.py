"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Operators process all rows and never truncate a text; task memory grows only with the longest text.
Each operator's docstring describes how it handles nulls, duplicate rows and other columns.
"""
