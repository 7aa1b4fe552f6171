"""Parser for landed OpenStreetMap XML extracts.

Documents are parsed in Arrow batches because Spark's ``from_xml`` is several times slower on these
files and accepts trailing text after the root element, such as a second, truncated download. The parser
only extracts the attributes declared in ``ELEMENT_TYPE``; casting and filtering are left to Spark.
"""

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType
from pyspark.sql.pandas.types import from_arrow_type

from riskfuse.functions.tags import serialize_tags
from riskfuse.sources.landing import MIN_EXTRACT_BYTES, OK, UNREADABLE, skip_reason

SUFFIX = ".osm"

# An OSM node, way or relation. ``refs`` holds a way's node IDs or a relation's member way IDs.
ELEMENT_TYPE = pa.struct(
    dict.fromkeys(["kind", "id", "version", "visible", "lat", "lon"], pa.string())
    | {"tags": pa.map_(pa.string(), pa.string()), "refs": pa.list_(pa.string())}
)


def _root(body: pa.StringScalar) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(body.as_py() or "")
    except ElementTree.ParseError:
        return None


def _element_to_record(element: ElementTree.Element) -> dict:
    tags, refs = {}, []
    for child in element:
        if child.tag == "tag" and "k" in child.attrib:
            tags[child.get("k")] = child.get("v", "")
        elif child.tag == "nd" or child.get("type") == "way":
            refs.append(child.get("ref"))
    return element.attrib | {"kind": element.tag, "tags": tags or None, "refs": refs}


def _parse_elements(body: pa.StringScalar, kinds: Sequence[str]) -> pa.Array:
    root = _root(body)
    records = (
        None
        if root is None
        else [
            _element_to_record(element) for kind in kinds for element in root.iter(kind)
        ]
    )
    return pa.array([records], pa.list_(ELEMENT_TYPE))


def _is_well_formed(bodies: pa.Array) -> pa.Array:
    return pa.array([_root(body) is not None for body in bodies], pa.bool_())


def _skip_reason(min_bytes: int) -> Column:
    return skip_reason(SUFFIX, F.octet_length("body"), min_bytes)


def _readable_body(min_bytes: int) -> Column:
    return F.when(_skip_reason(min_bytes).isNull(), F.try_validate_utf8("body"))


def _file_status(is_well_formed: Column, min_bytes: int) -> Column:
    parse_status = F.when(is_well_formed, OK).otherwise(UNREADABLE)
    return F.coalesce(_skip_reason(min_bytes), parse_status).alias("status")


def classify_map_files(
    files: DataFrame, min_bytes: int = MIN_EXTRACT_BYTES
) -> DataFrame:
    """Add each file's ``status``: ignored, undersized, unreadable or ok."""
    is_well_formed = F.arrow_udf(_is_well_formed, BooleanType())(
        _readable_body(min_bytes)
    )
    return files.select("*", _file_status(is_well_formed, min_bytes))


def read_elements(
    files: DataFrame, kinds: Sequence[str], min_bytes: int = MIN_EXTRACT_BYTES
) -> DataFrame:
    """Return one typed row per element of the given kinds, with its file's size in ``bytes`` and ``status``.

    A file with no matching elements, including any file whose status is not ok, yields one row with a null ``id``.
    """

    @F.arrow_udf(ArrayType(from_arrow_type(ELEMENT_TYPE)))
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays([_parse_elements(body, kinds) for body in bodies])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream filter.
    parsed = files.withColumn(
        "elements", parse.asNondeterministic()(_readable_body(min_bytes))
    ).select(
        "object_key",
        F.octet_length("body").cast("bigint").alias("bytes"),
        _file_status(F.isnotnull("elements"), min_bytes),
        "elements",
    )
    return parsed.select(
        "*", F.posexplode_outer("elements").alias("position", "element")
    ).select(
        "object_key",
        "bytes",
        "status",
        "position",
        "element.kind",
        F.col("element.id").try_cast("bigint").alias("id"),
        F.col("element.version").try_cast("int").alias("version"),
        F.col("element.visible").eqNullSafe("false").alias("deleted"),
        F.col("element.lat").try_cast("double").alias("lat"),
        F.col("element.lon").try_cast("double").alias("lon"),
        serialize_tags(F.col("element.tags")).alias("tags"),
        F.col("element.refs").try_cast("array<bigint>").alias("refs"),
    )
