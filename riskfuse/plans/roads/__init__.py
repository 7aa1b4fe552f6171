"""Road network analysis: flood exposure and access to hospitals."""
