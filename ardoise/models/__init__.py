"""Spark ML models trained on features pre-aggregated in Spark."""
