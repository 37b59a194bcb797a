"""Data sources and sinks: tables, inbound files, extracts and scratch space."""
