"""Exact Jaccard similarity join on word shingles. ``join`` is the entry point; the other modules implement its stages."""
