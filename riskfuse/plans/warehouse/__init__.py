"""Validation, catalog registration and warehouse loading for curated data."""
