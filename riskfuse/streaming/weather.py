"""Weather streaming jobs: file ingestion, observation deduplication and the latest weather per city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.times import DAY, MICROS_PER_SECOND, event_time
from riskfuse.lake import Lake, cached, attach_observation
from riskfuse.operators.columns import alias_columns
from riskfuse.operators.latest import earliest_per_key, latest_per_key
from riskfuse.operators.partitioning import spread
from riskfuse.plans.weather.reports import (
    OBSERVATION_KEYS,
    filter_valid_observations,
    report_fields,
)
from riskfuse.schemas import PROCESSED_REPORTS_SCHEMA
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sources.weather_json import (
    extract_valid_reports,
    parse_weather_files,
    get_rejected_files,
)
from riskfuse.streaming.runner import (
    read_written_batches,
    run_available_now,
    write_batch,
)


def ingest_weather_stream(files: DataFrame, lake: Lake) -> DataFrame:
    """Parse landed files as they arrive, quarantine invalid files, and return the processed table."""
    processed_path = lake.processed("weather_stream")
    quarantine_path = lake.quarantine("weather_stream")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_weather_files(spread(batch_df))) as parsed:
            write_batch(extract_valid_reports(parsed), processed_path, batch_id)
            write_batch(get_rejected_files(parsed), quarantine_path, batch_id)

    run_available_now(files, ingest_batch, lake.progress("weather_ingest"))
    return read_written_batches(
        files.sparkSession, processed_path, PROCESSED_REPORTS_SCHEMA
    )


def deduplicate_stream(
    reports: DataFrame, lake: Lake, max_delay_seconds: int = 7 * DAY
) -> DataFrame:
    """Append the first fetch of each observation, quarantine late reports, and return the deduplicated table.

    Reports must arrive in fetch order. ``dropDuplicates`` would keep an arbitrary fetch within a micro-batch,
    and with a watermark, one future-dated report would cause valid reports to be dropped. Observation keys
    are instead kept in a state table and evicted once any further fetch would exceed the allowed delay.
    """
    output_path = lake.processed("weather_once")
    quarantine_path = lake.quarantine("late_reports")
    stream = filter_valid_observations(reports).withColumn("dt", event_time(reports))
    fetch_time = F.unix_micros("fetched_at")
    deadline = F.unix_micros("dt") + max_delay_seconds * MICROS_PER_SECOND

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = VersionedTable(
            batch_df.sparkSession, lake.progress("seen_observations")
        )
        if state.notes.get("batch") == batch_id:
            return
        observed_df, batch_metrics = attach_observation(batch_df, now=F.max(fetch_time))
        write_batch(
            observed_df.filter(fetch_time > deadline), quarantine_path, batch_id
        )
        seen_keys = state.read_or_empty(batch_df.select(OBSERVATION_KEYS).schema)
        first_fetches = earliest_per_key(
            batch_df.filter(fetch_time <= deadline),
            OBSERVATION_KEYS,
            "fetched_at",
            "fetch_id",
        )
        new_reports = write_batch(
            first_fetches.join(seen_keys, OBSERVATION_KEYS, "anti").select(
                batch_df.columns
            ),
            output_path,
            batch_id,
        )
        is_unexpired = deadline >= (batch_metrics.get["now"] or 0)
        state.replace(
            seen_keys.unionByName(new_reports.select(OBSERVATION_KEYS)).filter(
                is_unexpired
            ),
            batch=batch_id,
        )
        state.retire()

    run_available_now(stream, deduplicate_batch, lake.progress("weather_once"))
    return read_written_batches(reports.sparkSession, output_path, stream.schema)


def track_latest_weather(reports: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the latest observation for each city into a stored table, and return that table.

    Selecting the latest record per key is idempotent, so micro-batches are safe to replay.
    """
    table_path = lake.curated("city_weather")
    fields = report_fields("fetch_id", "name", "temp", "humidity", "rain_mm")
    stream = filter_valid_observations(reports).select(
        "id", event_time(reports).alias("dt"), *alias_columns(fields)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        weather_table = VersionedTable(batch_df.sparkSession, table_path)
        combined = batch_df.unionByName(weather_table.read_or_empty(batch_df.schema))
        weather_table.replace(latest_per_key(combined, ["id"], "dt", "fetch_id"))
        weather_table.retire()

    run_available_now(stream, upsert_batch, lake.progress("city_weather"))
    return VersionedTable(reports.sparkSession, table_path).read_or_empty(stream.schema)
