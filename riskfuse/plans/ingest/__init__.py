"""Ingestion of landed files into the processed zone, and landing audits."""
