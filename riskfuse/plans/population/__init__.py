"""Population counts by region and year, and the population raster."""
