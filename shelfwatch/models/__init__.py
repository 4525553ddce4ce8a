"""Forecasting, clustering and recommendation models trained on the ingested tables."""
