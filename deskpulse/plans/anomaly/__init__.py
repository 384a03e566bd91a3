"""Anomaly detection for heart rate and pace."""
