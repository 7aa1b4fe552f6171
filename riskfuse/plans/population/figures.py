"""Parses the population feed and maintains one current figure per region and year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.numbers import floor_div, truncated_int
from riskfuse.functions.regions import REGION_YEAR
from riskfuse.lake import Lake
from riskfuse.operators.latest import latest_per_key
from riskfuse.sinks.files import append_parquet, filter_new_rows, overwrite_parquet
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sources.population_csv import read_population_csv
from riskfuse.sources.tables import read_table

# Maximum number of consecutive feed lines that a single task sorts for one region and year.
LINES_PER_BLOCK = 2**18


def feed_block(line_id: Column) -> Column:
    """Return the index of the feed block that contains ``line_id``."""
    return floor_div(line_id, LINES_PER_BLOCK)


def parse_lines(demographics: DataFrame) -> DataFrame:
    """Drop lines without a region code and parse year and population as integers (null if unparseable)."""
    int_cols = [
        truncated_int(F.col(name).cast("string")).alias(name)
        for name in ("year", "population")
    ]
    return demographics.filter(F.col("region_code") != "").select(
        "line_id", "region_code", *int_cols
    )


def clean_lines(demographics: DataFrame) -> DataFrame:
    """Parse the lines with a non-empty population, keeping unparseable values as null."""
    return parse_lines(demographics.filter(F.col("population").cast("string") != ""))


def clean_population_csv(
    spark: SparkSession, path: str, lake: Lake, multiline: bool = False
) -> DataFrame:
    """Overwrite the processed population table with the cleaned lines of the raw CSV."""
    lines = clean_lines(read_population_csv(spark, path, multiline))
    return overwrite_parquet(lines, lake.processed("demographics"))


def _is_valid_figure() -> Column:
    return F.isnotnull("year") & (F.col("population") >= 0).eqNullSafe(True)


def get_current_figures(demographics: DataFrame) -> DataFrame:
    """Return the ``population`` from the latest valid line for each region and year."""
    valid_lines = clean_lines(demographics).filter(_is_valid_figure())
    return latest_per_key(valid_lines, REGION_YEAR, "line_id").drop("line_id")


def build_validity_ranges(demographics: DataFrame) -> DataFrame:
    """Return each current figure with its half-open validity range ``[from_year, to_year)``."""
    next_year = F.lead("year", default=2**31 - 1).over(
        Window.partitionBy("region_code").orderBy("year")
    )
    return get_current_figures(demographics).select(
        "region_code",
        F.col("year").alias("from_year"),
        next_year.alias("to_year"),
        "population",
    )


def is_valid_in_year() -> Column:
    """Check whether ``year`` falls within a range from :func:`build_validity_ranges`."""
    return F.expr("from_year <= year AND year < to_year")


def with_population(region_years: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the region's latest ``population`` at or before ``year`` using an as-of join."""
    figures = build_validity_ranges(demographics).withColumnRenamed(
        "region_code", "figure_of"
    )
    join_condition = (F.col("region_code") == F.col("figure_of")) & is_valid_in_year()
    return region_years.join(figures, join_condition, "left").select(
        *region_years.columns, "population"
    )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive line spans into one row per key, counting revisions within and between spans."""
    prev_population = F.lag("population").over(
        Window.partitionBy(*keys).orderBy("line_id")
    )
    return (
        spans.withColumn("revised", F.col("first_population") != prev_population)
        .groupBy(keys)
        .agg(
            F.max_by("population", "line_id").alias("population"),
            F.max("line_id").alias("line_id"),
            F.min_by("first_population", "line_id").alias("first_population"),
            (F.sum("revisions") + F.count_if("revised")).alias("revisions"),
        )
    )


def _apply_lines(existing: DataFrame, lines: DataFrame) -> DataFrame:
    last_applied = existing.select(*REGION_YEAR, F.col("line_id").alias("applied"))
    new_lines = lines.join(last_applied, REGION_YEAR, "left").filter(
        "applied IS NULL OR line_id > applied"
    )
    blocks = _merge_spans(
        new_lines.withColumn("block", feed_block(F.col("line_id"))),
        [*REGION_YEAR, "block"],
    )
    return _merge_spans(existing.unionByName(blocks.drop("block")), REGION_YEAR)


def apply_population_lines(demographics: DataFrame, lake: Lake) -> DataFrame:
    """Upsert feed lines into the population table and quarantine invalid ones.

    Stored rows, blocks and single lines share one partial aggregate schema, so they can be merged
    in stages. Lines at or before the last applied ``line_id`` for their key are ignored.
    """
    lines = clean_lines(demographics)
    quarantine_path = lake.quarantine("demographics")
    append_parquet(
        filter_new_rows(lines.filter(~_is_valid_figure()), "line_id", quarantine_path),
        quarantine_path,
    )
    spans = lines.filter(_is_valid_figure()).withColumns(
        {"first_population": F.col("population"), "revisions": F.lit(0).cast("bigint")}
    )
    table = VersionedTable(demographics.sparkSession, lake.processed("population"))
    table.replace(_apply_lines(table.read_or_empty(spans.schema), spans))
    return table.read()


def population_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert population releases and revisions, keeping one current figure per region and year."""
    return apply_population_lines(
        read_table(spark, data_dir, "demographics"), Lake.at(spark, output_dir)
    )
