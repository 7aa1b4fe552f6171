"""Map place names to region codes, for lookups small enough to inline in the query plan."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities covered by the daily and curated indices, and the fallback code for all other places.
CORE_REGIONS = {"London": "LON", "Manchester": "MAN", "Birmingham": "BIR"}
UNKNOWN_REGION = "UNK"

REGION_YEAR = ["region_code", "year"]


def region_of(
    name: Column, regions: Mapping[str, str] = CORE_REGIONS, default: str | None = None
) -> Column:
    """Look up the region code by exact name match, returning ``default`` for unmatched or null names."""
    codes = [F.when(name == region_name, code) for region_name, code in regions.items()]
    return F.coalesce(*codes, F.lit(default).cast("string"))
