"""Column expressions for map tags, stored as a JSON object string in the ``tags`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_TAGS_JSON = "{}"


def tag_map() -> Column:
    """Parse ``tags`` into a map. Most nodes have no tags, so they skip parsing and return null."""
    return F.when(
        F.col("tags") != EMPTY_TAGS_JSON, F.from_json("tags", "map<string, string>")
    )


def serialize_tags(tags: Column) -> Column:
    """Serialize a tag map to JSON. A null map becomes an empty object."""
    return F.coalesce(F.to_json(tags), F.lit(EMPTY_TAGS_JSON))


def tag(key: str) -> Column:
    """Return the tag value for ``key``, or null if it is absent."""
    # Only parse JSON that contains the literal key or an escape sequence that could encode it.
    may_have_key = F.col("tags").contains(f'"{key}"') | F.col("tags").contains("\\")
    return F.when(may_have_key, F.get_json_object("tags", f"$['{key}']"))


def is_facility() -> Column:
    """Return whether the row has an ``amenity`` tag. Never null."""
    return tag("amenity").isNotNull()


def is_hospital() -> Column:
    """Return whether the ``amenity`` tag is ``hospital``. Never null."""
    return tag("amenity").eqNullSafe("hospital")
