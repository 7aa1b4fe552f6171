"""Data quality checks for the curated vulnerability table: profiling, expectations and a quality gate.

Each job rebuilds the table first, unless ``rebuild`` is False.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.lake import Lake
from riskfuse.operators.quality import (
    Expectation,
    violates_any,
    enforce,
    format_failures,
    profile,
    validate,
    with_failure_reasons,
)
from riskfuse.plans.regional.curated import (
    CURATED_NAME,
    INDEX_COLUMNS,
    load_or_rebuild_curated,
)
from riskfuse.plans.steps import run_concurrently
from riskfuse.sinks.files import overwrite_parquet

log = logging.getLogger(__name__)

# Null and range checks for plausible population and score values.
_VALUE_RULES = (
    Expectation("not_null", "population"),
    Expectation("between", "population", 1_000, 20_000_000),
    Expectation("not_null", "uvi"),
    Expectation("between", "uvi", 0, 5_000),
)
EXPECTATIONS = (
    Expectation("exists", "region_code"),
    Expectation("exists", "year"),
    *_VALUE_RULES,
)
QUALITY_GATE_RULES = (
    Expectation("not_null", "region_code"),
    Expectation("not_null", "year"),
    *_VALUE_RULES,
)

SAMPLE_ROWS = 5


def publish(
    df: DataFrame,
    lake: Lake,
    rules: Sequence[Expectation] = QUALITY_GATE_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish valid rows, quarantine invalid rows, and return both with a ``destination`` column.

    With ``strict``, any rule violation fails the job before anything is published.
    """
    if strict:
        enforce(validate(df, rules))
    is_invalid = violates_any(df, rules)
    invalid_df, valid_df = run_concurrently(
        df.sparkSession,
        lambda: overwrite_parquet(
            with_failure_reasons(df.filter(is_invalid), rules),
            lake.quarantine(CURATED_NAME),
        ),
        lambda: overwrite_parquet(df.filter(~is_invalid), lake.curated("published")),
    )
    valid_df = valid_df.withColumns(
        {"reasons": F.lit(""), "destination": F.lit("published")}
    )
    return valid_df.unionByName(
        invalid_df.withColumn("destination", F.lit("quarantined"))
    )


def report_expectations(
    curated: DataFrame, lake: Lake, expectations: Sequence[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Evaluate the expectations, then write, log and return the validation report."""
    report = overwrite_parquet(
        validate(curated, expectations), lake.curated("expectations")
    )
    failures = format_failures(report)
    log.log(
        logging.WARNING if failures else logging.INFO,
        "overall success: %s %s",
        not failures,
        failures,
    )
    return report


def curated_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Profile the stored curated table: data types, null counts and value ranges."""
    curated = load_or_rebuild_curated(
        spark, data_dir, Lake.at(spark, output_dir), rebuild
    )
    log.info("schema of the curated table:\n%s", curated.schema.treeString())
    for row in curated.take(SAMPLE_ROWS):
        log.info("sample row: %s", row.asDict(recursive=True))
    return profile(curated.select(INDEX_COLUMNS))


def curated_expectations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expectations: Sequence[Expectation] = EXPECTATIONS,
    rebuild: bool = True,
) -> DataFrame:
    """Validate the stored curated table against the expectations, and return the report."""
    lake = Lake.at(spark, output_dir)
    return report_expectations(
        load_or_rebuild_curated(spark, data_dir, lake, rebuild), lake, expectations
    )


def curated_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    rebuild: bool = True,
) -> DataFrame:
    """Publish valid curated rows and quarantine invalid rows with their failure reasons."""
    lake = Lake.at(spark, output_dir)
    result_df = publish(
        load_or_rebuild_curated(spark, data_dir, lake, rebuild), lake, strict=strict
    )
    return result_df.select(*INDEX_COLUMNS, "reasons", "destination")
