"""Parser for landed weather responses, one JSON object per file. Parsing runs in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.times import STAMP_PATTERN, checked_timestamp, parse_stamp
from riskfuse.operators.columns import alias_columns, with_column_once
from riskfuse.schemas import WEATHER_CONDITION_TYPE, WEATHER_READING_TYPES, to_ddl
from riskfuse.sources.landing import BLANK, IGNORED, OK, UNREADABLE

SUFFIX = ".json"

# Fields to parse. A field with the wrong type becomes null without affecting the others.
# Weather services report the past hour's rainfall as either ``mm_1h`` or ``1h``.
_READING_TYPES = WEATHER_READING_TYPES | {"rain": "struct<mm_1h: double, `1h`: double>"}
RESPONSE_SCHEMA = f"id bigint, name string, dt variant, {to_ddl(_READING_TYPES)}, weather array<string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _sentinel_hash() -> Column:
    return F.xxhash64("body").cast("string")


def _parse_with_sentinel(item_type: str) -> Column:
    """Parse the body as the first of two ``items``, setting ``fault`` unless it fully matches ``item_type``.

    Spark's JSON parser stops after the first value and ignores trailing text. To detect that, the body
    is wrapped in an array and followed by a sentinel derived from its hash. The sentinel is the second
    element only if the body is exactly one JSON value.
    """
    envelope = F.concat(
        F.lit('{"items":['),
        "body",
        F.lit(',{"seal":"'),
        _sentinel_hash(),
        F.lit('"}]}'),
    )
    return F.from_json(
        envelope, f"items array<{item_type}>, fault string", _STRICT_JSON_OPTIONS
    )


def _is_single_json_object(parsed: Column) -> Column:
    payload = F.get(parsed["items"], 0)
    sentinel = F.get(parsed["items"], 1)
    return (
        parsed["fault"].isNull()
        & payload.isNotNull()
        & sentinel["seal"].eqNullSafe(_sentinel_hash())
    )


def _with_status(files: DataFrame, is_known_valid: Column) -> DataFrame:
    untyped = F.col("untyped")
    status = (
        F.when(~F.col("object_key").endswith(SUFFIX), IGNORED)
        .when(is_known_valid, OK)
        .when(~_is_single_json_object(untyped), UNREADABLE)
        .when(F.array_max(F.map_values(untyped["items"][0])).isNull(), BLANK)
        .otherwise(OK)
    )
    parsed = with_column_once(
        files,
        "untyped",
        F.when(~is_known_valid, _parse_with_sentinel("map<string, string>")),
    )
    return with_column_once(parsed, "status", status).drop("untyped")


def classify_weather_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``: ignored, unreadable, blank or ok."""
    return _with_status(files, F.lit(False))


def _parse_observation_time(dt: Column) -> Column:
    """Convert epoch seconds, given as an integer or a string of digits, to a timestamp."""
    variant_type = F.schema_of_variant(dt)
    text = dt.try_cast("string")
    is_epoch_seconds = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"^[0-9]+\z")
    )
    return F.when(is_epoch_seconds, checked_timestamp(text.try_cast("bigint")))


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, its report fields if the status is ok, and its ``body``.

    Well-formed responses are parsed once. Only those that do not match ``RESPONSE_SCHEMA`` are parsed again.
    """
    typed = with_column_once(
        files, "typed", _parse_with_sentinel(f"struct<{RESPONSE_SCHEMA}, seal string>")
    )
    responses = typed.withColumn("response", F.get("typed.items", 0))
    is_known_valid = _is_single_json_object(F.col("typed")) & F.isnotnull("response.id")
    filename_timestamp = F.regexp_extract(
        "object_key", rf"({STAMP_PATTERN})\.json\z", 1
    )
    conditions = F.transform(
        "response.weather", lambda item: F.from_json(item, WEATHER_CONDITION_TYPE)
    )
    readings = {name: f"response.{name}" for name in WEATHER_READING_TYPES}
    rain = F.col("response.rain")
    readings["rain"] = rain.withField(
        "mm_1h", F.coalesce(rain["mm_1h"], rain["1h"])
    ).dropFields("1h")
    return _with_status(responses, is_known_valid).select(
        "object_key",
        "landed_at",
        "status",
        parse_stamp(filename_timestamp).alias("fetched_at"),
        "response.id",
        "response.name",
        _parse_observation_time(F.col("response.dt")).alias("dt"),
        *alias_columns(readings),
        conditions.alias("weather"),
        "body",
    )


def extract_valid_reports(parsed: DataFrame) -> DataFrame:
    """Return the valid reports, keeping the raw ``response`` to preserve fields that are not in the schema."""
    return (
        parsed.filter(F.col("status") == OK)
        .drop("status")
        .withColumnRenamed("body", "response")
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the unreadable and blank files with their raw bodies."""
    rejected = parsed.filter(F.col("status").isin(UNREADABLE, BLANK))
    return rejected.select("object_key", "landed_at", "status", "body")
