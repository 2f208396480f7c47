"""Forecasting model training, tuning, selection, explainability and registration."""
