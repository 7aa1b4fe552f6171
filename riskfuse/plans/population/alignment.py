"""Aligns each region's population data to the years covered by the weather reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.regions import CORE_REGIONS
from riskfuse.functions.times import epoch_seconds, utc_year
from riskfuse.operators.sequences import forward_fill, fill_missing_periods
from riskfuse.plans.population.figures import feed_block, parse_lines
from riskfuse.sources.tables import read_tables


def get_report_year_range(reports: DataFrame) -> range:
    """Return the range of years spanned by core region reports, or an empty range if there are none."""
    seconds = epoch_seconds(reports)
    core_reports = reports.filter(F.col("name").isin(list(CORE_REGIONS)))
    first_year, last_year = core_reports.agg(
        utc_year(F.min(seconds)), utc_year(F.max(seconds))
    ).first()
    return range(0) if first_year is None else range(first_year, last_year + 1)


def align_population(demographics: DataFrame, years: range) -> DataFrame:
    """Return each region's feed lines within ``years``, adding a placeholder row for each missing year.

    Null populations are forward-filled within each region and flagged as ``carried``.
    Values from before the first year are not used.
    """
    lines = fill_missing_periods(
        parse_lines(demographics), ["region_code"], "year", years
    )
    line_id = F.zeroifnull("line_id")
    block = F.struct("year", feed_block(line_id))
    return forward_fill(
        lines, ["region_code"], block, line_id, "population", into="filled"
    ).select(
        "region_code",
        "year",
        "line_id",
        F.col("filled").alias("population"),
        (F.isnull("population") & F.isnotnull("filled")).alias("carried"),
    )


def compute_yearly_coverage(aligned: DataFrame) -> DataFrame:
    """Count the aligned rows per year with a reported, forward-filled or missing population."""
    return aligned.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("region_code").alias("regions"),
        F.count_if(F.isnotnull("population") & ~F.col("carried")).alias("reported"),
        F.count_if("carried").alias("carried"),
        F.count_if(F.isnull("population")).alias("missing"),
    )


def population_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each region's population across the years covered by the weather reports."""
    demographics, reports = read_tables(
        spark, data_dir, "demographics", "weather_reports"
    )
    return align_population(demographics, get_report_year_range(reports))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts of reported, forward-filled and missing population values."""
    return compute_yearly_coverage(population_year_fill(spark, data_dir))
