"""Shared utilities for corpus operators: Spark execution, word tokenization and array helpers."""
