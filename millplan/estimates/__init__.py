"""Approximate aggregations, forecasts and other statistical estimates."""
