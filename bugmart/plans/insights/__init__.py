"""Approximate aggregates, graph analytics, forecasts and predictions."""
