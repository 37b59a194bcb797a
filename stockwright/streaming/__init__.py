"""Streaming jobs. Each starts a query on a feed and commits every micro-batch exactly once."""
