"""Regression, prediction, forecasting and clustering models trained on flight data."""
