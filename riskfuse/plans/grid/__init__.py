"""Vulnerability indices on the 0.01-degree grid and the maps derived from them."""
