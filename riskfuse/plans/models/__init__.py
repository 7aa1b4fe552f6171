"""Models that estimate vulnerability where an input is missing."""
