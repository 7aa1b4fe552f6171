"""The weather archive: latest reports, climate summaries and data quality checks."""
