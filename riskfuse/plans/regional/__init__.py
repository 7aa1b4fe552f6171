"""Vulnerability indices by region and year."""
