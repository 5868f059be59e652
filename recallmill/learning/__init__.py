"""Spark ML models trained on recall records: causes, severity, duration and theme discovery."""
