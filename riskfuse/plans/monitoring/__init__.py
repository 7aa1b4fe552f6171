"""Alarms and latency reports based on the platform's service metrics."""
