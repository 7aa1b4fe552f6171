"""Vulnerability indices updated incrementally from streaming inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import CELL_COLUMNS
from riskfuse.functions.numbers import floor_div
from riskfuse.functions.regions import REGION_YEAR
from riskfuse.functions.scores import REPORT_TERMS, weighted_score
from riskfuse.functions.times import epoch_seconds, utc_year
from riskfuse.lake import Lake
from riskfuse.operators.joins import Lookup, join_lookup
from riskfuse.plans.grid.density import INDEX_COLUMNS, compute_density_index
from riskfuse.plans.population.figures import is_valid_in_year, build_validity_ranges
from riskfuse.plans.steps import run_concurrently
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.streaming.runner import (
    read_written_batches,
    run_available_now,
    write_batch,
)

_SCORES_SCHEMA = (
    "fetch_id bigint, region_code string, year int, population int, uvi double"
)

# The stored density index is partitioned by one-degree block. Block coordinates are taken modulo the
# table's stride, which bounds the number of partitions.
_CELLS_PER_BLOCK = 100
_STRIDES = (4, 8, 16, 32, 64)
CELLS_PER_PARTITION = 2**18


def score_report_stream(
    reports: DataFrame, city_codes: DataFrame, demographics: DataFrame, lake: Lake
) -> DataFrame:
    """Append a score for each report with a match in ``city_codes``, and return all scores written so far.

    The static lookup tables are prepared and sized once per run rather than once per micro-batch.
    """
    spark = reports.sparkSession
    output_path = lake.curated("report_scores")
    city_lookup, population_lookup = run_concurrently(
        spark,
        lambda: Lookup.measure(city_codes),
        lambda: Lookup.measure(build_validity_ranges(demographics)),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_year = batch_df.filter(F.isnotnull("dt")).withColumn(
            "year", utc_year(epoch_seconds(batch_df))
        )
        with_region = join_lookup(with_year, city_lookup, ["name"])
        with_population = join_lookup(
            with_region, population_lookup, ["region_code"], "left", is_valid_in_year()
        )
        uvi = weighted_score(REPORT_TERMS).alias("uvi")
        write_batch(
            with_population.select("fetch_id", *REGION_YEAR, "population", uvi),
            output_path,
            batch_id,
        )

    run_available_now(reports, score_batch, lake.progress("report_scores"))
    return read_written_batches(spark, output_path, _SCORES_SCHEMA)


def _get_cell_store(
    spark: SparkSession, table_path: str, stride: int
) -> VersionedTable:
    row, column = (
        F.pmod(floor_div(F.col(axis), _CELLS_PER_BLOCK), F.lit(stride))
        for axis in CELL_COLUMNS
    )
    return VersionedTable(spark, table_path, row * stride + column)


def track_grid_density(
    reports: DataFrame,
    nodes: DataFrame,
    lake: Lake,
    cells_per_partition: int = CELLS_PER_PARTITION,
) -> DataFrame:
    """Incrementally update the density index from the report and node streams, and return the stored table.

    The streaming state holds two counts per cell, whereas a stream-stream join would have to keep every
    row. Each micro-batch emits the new totals of the changed cells, so replays are idempotent.

    A micro-batch writes one file per affected partition. The table therefore uses few partitions regardless of
    the area it covers, and is repartitioned whenever they average more than ``cells_per_partition`` cells.
    """
    table_path = lake.curated("grid_density_current")
    density_index = compute_density_index(reports, nodes)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_table = VersionedTable(batch_df.sparkSession, table_path)
        # A table written without stride metadata uses the largest stride.
        stride = (
            existing_table.notes.get("stride", _STRIDES[-1])
            if existing_table.version
            else _STRIDES[0]
        )
        cell_store = _get_cell_store(batch_df.sparkSession, table_path, stride)
        num_cells = cell_store.merge(
            batch_df, CELL_COLUMNS, compact=True, notes={"stride": stride}
        ).count()
        target_stride = next(
            (s for s in _STRIDES if num_cells <= s**2 * cells_per_partition),
            _STRIDES[-1],
        )
        if target_stride != stride:
            cell_store = _get_cell_store(
                batch_df.sparkSession, table_path, target_stride
            )
            cell_store.replace(cell_store.read(), stride=target_stride)
        cell_store.retire()

    run_available_now(
        density_index, upsert_batch, lake.progress("grid_density"), "update"
    )
    return (
        VersionedTable(reports.sparkSession, table_path)
        .read_or_empty(density_index.schema)
        .select(INDEX_COLUMNS)
    )
