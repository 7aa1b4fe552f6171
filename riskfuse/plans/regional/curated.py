"""The curated vulnerability table: core city weather reports joined with population and map areas."""

import logging
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.regions import CORE_REGIONS, REGION_YEAR, region_of
from riskfuse.functions.scores import REPORT_TERMS, weighted_score
from riskfuse.functions.times import epoch_seconds, in_year, utc_year
from riskfuse.lake import Lake, materialize
from riskfuse.operators.columns import union_all
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.partitioning import coalesce_input_splits
from riskfuse.plans.population.alignment import (
    align_population,
    get_report_year_range,
    compute_yearly_coverage,
)
from riskfuse.plans.steps import run_concurrently
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_tables, get_table_path

log = logging.getLogger(__name__)

CURATED_NAME = "urban_vulnerability"
INDEX_COLUMNS = [*REGION_YEAR, "fetch_id", "area_id", "population", "uvi"]


def read_curated_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read reports, demographics and areas, preserving the stored type of the reports' ``dt`` column."""
    reports = spark.read.parquet(get_table_path(data_dir, "weather_reports"))
    return [reports, *read_tables(spark, data_dir, "demographics", "map_areas")]


def _filter_core_regions(df: DataFrame) -> DataFrame:
    core_df = df.filter(F.col("name").isin(list(CORE_REGIONS)))
    return core_df.withColumn("region_code", region_of(F.col("name")))


def get_core_reports(reports: DataFrame) -> DataFrame:
    """Return core city reports with a non-null ``dt``, adding ``region_code`` and ``year``."""
    dated_reports = _filter_core_regions(reports).filter(F.isnotnull("dt"))
    return dated_reports.withColumn("year", utc_year(epoch_seconds(reports)))


def filter_reports_by_partitions(
    reports: DataFrame, partitions: Iterable[tuple[str, int]]
) -> DataFrame:
    """Filter reports to the given (region, year) partitions, with predicate pushdown on ``name`` and ``dt``."""
    name_by_code = {code: name for name, code in CORE_REGIONS.items()}
    predicates = (
        (F.col("name") == name_by_code[code]) & in_year(reports, year)
        for code, year in partitions
    )
    return reports.filter(reduce(operator.or_, predicates, F.lit(False)))


def score_reports(
    reports: DataFrame, aligned: DataFrame, areas: DataFrame
) -> DataFrame:
    """Score each combination of a report, an aligned population row for its year, and an area in its region.

    Population and areas are joined first, so the reports, which have very few distinct join keys, need
    only one lookup join. Area attributes are kept, but geometry is dropped to avoid repeating it per report.
    """
    population = aligned.filter(F.col("region_code").isin(*CORE_REGIONS.values()))
    lookup = population.select(*REGION_YEAR, "population").join(
        _filter_core_regions(areas).drop("name", "wkb"), "region_code"
    )
    joined = join_lookup(get_core_reports(reports), lookup, REGION_YEAR)
    return joined.withColumn("uvi", weighted_score(REPORT_TERMS))


def build_curated_rows(
    reports: DataFrame, demographics: DataFrame, areas: DataFrame
) -> DataFrame:
    """Build the curated table's rows by aligning the population data and scoring the reports."""
    return score_reports(
        reports, align_population(demographics, get_report_year_range(reports)), areas
    )


def repartition_by_region_year(df: DataFrame) -> DataFrame:
    """Rebalance by region and year, sizing partitions adaptively to produce fewer, evenly sized files."""
    return df.hint("rebalance", *REGION_YEAR)


def write_curated(df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the curated table, partitioned by region and year."""
    return overwrite_parquet(
        repartition_by_region_year(df), lake.curated(CURATED_NAME), REGION_YEAR
    )


def load_or_rebuild_curated(
    spark: SparkSession, data_dir: str, lake: Lake, rebuild: bool = True
) -> DataFrame:
    """Rebuild the curated table from ``data_dir``, or read the existing table if ``rebuild`` is false."""
    if rebuild:
        return write_curated(
            build_curated_rows(*read_curated_inputs(spark, data_dir)), lake
        )
    return spark.read.parquet(lake.curated(CURATED_NAME))


def score_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``uvi`` per region and year (0.1% rank error)."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile_approx("uvi", list(quantiles.values()), 1000)
    percentile_cols = [percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    scores = coalesce_input_splits(
        scored.select(*REGION_YEAR, "uvi").filter(F.isnotnull("uvi"))
    )
    return scores.groupBy(REGION_YEAR).agg(
        F.count("*").alias("scores"), *percentile_cols
    )


def vulnerability_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join weather, forward-filled population and boundaries into the curated vulnerability table."""
    reports, demographics, areas = read_curated_inputs(spark, data_dir)
    inputs = {"weather": reports, "demographics": demographics, "areas": areas}
    sources = union_all(
        df.select(F.lit(name).alias("source")) for name, df in inputs.items()
    )
    counts = sources.agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in inputs)
    )
    counts_row, aligned = run_concurrently(
        spark,
        counts.first,
        lambda: materialize(
            align_population(demographics, get_report_year_range(reports))
        ),
    )
    log.info("input rows: %s", counts_row.asDict())
    lake = Lake.at(spark, output_dir)
    coverage, curated = run_concurrently(
        spark,
        compute_yearly_coverage(aligned).collect,
        lambda: write_curated(score_reports(reports, aligned, areas), lake),
    )
    for row in sorted(coverage):
        log.info("population coverage: %s", row.asDict())
    return curated.select(INDEX_COLUMNS)


def index_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the curated index per region and year for drift monitoring."""
    return score_quantiles(build_curated_rows(*read_curated_inputs(spark, data_dir)))
