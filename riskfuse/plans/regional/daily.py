"""The daily index: a weighted score for each weather report, based on data for its region and year.

Missing inputs are treated as empty, and legacy column names are supported.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskfuse.functions.regions import (
    CORE_REGIONS,
    REGION_YEAR,
    UNKNOWN_REGION,
    region_of,
)
from riskfuse.functions.scores import REGIONAL_TERMS, weighted_score
from riskfuse.functions.times import event_time, utc_year
from riskfuse.lake import Lake
from riskfuse.operators.columns import (
    ensure_columns,
    rename_if_present,
    require_columns,
    union_all,
)
from riskfuse.operators.joins import star_join
from riskfuse.operators.quality import row_counts
from riskfuse.operators.sampling import stable_sample
from riskfuse.plans.population.figures import clean_lines
from riskfuse.plans.steps import run_concurrently
from riskfuse.schemas import TABLE_SCHEMAS
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_or_empty, read_tables, get_table_path

INPUT_TABLES = ("weather_reports", "demographics", "map_nodes", "flood_risks")
CURATED_NAME = "uvi"
SCHEMA = "region string, timestamp timestamp, uvi_score double"

# The region and year covered by the map extract, and the default year for weather without a ``dt`` column.
MAPPED_REGION, MAPPED_YEAR = "LON", 2025
UNDATED_YEAR = 2025


class DailyInputs(NamedTuple):
    """Paths to the Parquet inputs, any of which may not exist."""

    weather: str
    demographics: str
    nodes: str
    floods: str

    @classmethod
    def under(cls, data_dir: str) -> "DailyInputs":
        """Build the input table paths under ``data_dir``."""
        return cls(*(get_table_path(data_dir, name) for name in INPUT_TABLES))

    def read(self, spark: SparkSession) -> list[DataFrame]:
        """Read the four inputs, returning an empty DataFrame for any that is missing."""
        return [
            read_or_empty(spark, path, TABLE_SCHEMAS[name])
            for path, name in zip(self, INPUT_TABLES)
        ]


def _extract_report_keys(weather: DataFrame) -> DataFrame:
    if "dt" in weather.columns:
        timestamp = event_time(weather)
        year = utc_year(F.unix_seconds(timestamp))
    else:
        timestamp = F.lit(None).cast("timestamp")
        year = F.lit(UNDATED_YEAR)
    region = region_of(F.col("name"), default=UNKNOWN_REGION)
    return require_columns(weather, ["name"], "the weather input").select(
        region.alias("region_code"), year.alias("year"), timestamp.alias("timestamp")
    )


def _prepare_population(demographics: DataFrame) -> DataFrame:
    lines = rename_if_present(demographics, {"pop_year": "year"})
    # A string column indicates the raw feed; a numeric column has already been cleaned.
    if (
        "population" in lines.columns
        and lines.schema["population"].dataType == StringType()
    ):
        lines = clean_lines(ensure_columns(lines, {"line_id": F.lit(None)}))
    lines = rename_if_present(lines, {"population": "population_density"})
    return lines.select(*REGION_YEAR, "population_density")


def _build_dimensions(
    demographics: DataFrame, nodes: DataFrame, floods: DataFrame
) -> list[DataFrame]:
    """Build population, exposure and flood risk dimensions by region and year, for regions reports can match."""
    exposure = nodes.select(
        F.lit(MAPPED_REGION).alias("region_code"),
        F.lit(MAPPED_YEAR).alias("year"),
        F.lit(1.0).alias("infra_exposure"),
    )
    risks = rename_if_present(floods, {"flood_year": "year"}).select(
        *REGION_YEAR, "flood_risk"
    )
    is_report_region = F.col("region_code").isin(*CORE_REGIONS.values(), UNKNOWN_REGION)
    return [
        df.filter(is_report_region)
        for df in (_prepare_population(demographics), exposure, risks)
    ]


def compute_daily_scores(
    weather: DataFrame,
    demographics: DataFrame,
    nodes: DataFrame,
    floods: DataFrame,
    join_strategy: str | None = None,
) -> DataFrame:
    """Score each combination of report, population row and flood assessment with the same region and year.

    Map data only indicates whether there is any exposure, so a single node is read.
    The anomaly term is zero here; see :func:`~riskfuse.plans.regional.features.compute_anomaly_scores`
    for scores that include it.
    """
    population, exposure, risks = _build_dimensions(demographics, nodes, floods)
    dimensions = [population, exposure.limit(1), risks]
    joined = star_join(
        _extract_report_keys(weather), dimensions, REGION_YEAR, join_strategy
    )
    return joined.withColumn("temp_anomaly", F.lit(0.0)).select(
        F.col("region_code").alias("region"),
        "timestamp",
        weighted_score(REGIONAL_TERMS).alias("uvi_score"),
    )


def write_daily_index(
    spark: SparkSession,
    inputs: DailyInputs,
    output_path: str,
    join_strategy: str | None = None,
) -> DataFrame:
    """Compute the daily index from the inputs and overwrite ``output_path`` with it."""
    return overwrite_parquet(
        compute_daily_scores(*inputs.read(spark), join_strategy), output_path
    )


def compute_join_fanout(
    weather: DataFrame, demographics: DataFrame, nodes: DataFrame, floods: DataFrame
) -> DataFrame:
    """Count each input's rows per region and year, and the rows a plain left join would produce."""
    count_names = ["reports", "population_rows", "node_rows", "flood_rows"]
    inputs = [
        _extract_report_keys(weather.filter(F.isnotnull("dt"))),
        *_build_dimensions(demographics, nodes, floods),
    ]
    keys = union_all(
        df.select(*REGION_YEAR, F.lit(side).alias("side"))
        for side, df in enumerate(inputs)
    )
    counts = [
        F.count_if(F.col("side") == side).alias(name)
        for side, name in enumerate(count_names)
    ]
    joined_rows = math.prod(F.greatest(name, F.lit(1)) for name in count_names)
    return (
        keys.groupBy(REGION_YEAR)
        .agg(*counts)
        .filter("reports > 0")
        .withColumn("joined_rows", joined_rows)
    )


def regional_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    join_strategy: str | None = None,
) -> DataFrame:
    """Join weather, population, map and flood data by region and year into the daily index."""
    output_path = Lake.at(spark, output_dir).curated(CURATED_NAME)
    return write_daily_index(
        spark, DailyInputs.under(data_dir), output_path, join_strategy
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the daily index join without running it, and show which keys cause fan-out."""
    return compute_join_fanout(*read_tables(spark, data_dir, *INPUT_TABLES))


def dev_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 1000
) -> DataFrame:
    """Write a sample of each daily index input for cheap development runs.

    The lake's ``processed/sample`` directory can then be used as ``data_dir`` for the daily jobs.
    """
    sample_dir = Lake.at(spark, output_dir).processed("sample")
    tables = dict(zip(INPUT_TABLES, read_tables(spark, data_dir, *INPUT_TABLES)))
    write_tasks = [
        partial(
            overwrite_parquet,
            stable_sample(table, rows),
            get_table_path(sample_dir, name),
        )
        for name, table in tables.items()
    ]
    samples = dict(zip(tables, run_concurrently(spark, *write_tasks)))
    return row_counts(tables, "input_rows").join(
        row_counts(samples, "sample_rows"), "source"
    )
