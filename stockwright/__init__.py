"""Replenishment, stock control and supplier analytics for multi-site manufacturers."""
