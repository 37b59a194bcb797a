"""Forecasting and recommendation models trained on the warehouse tables."""
