"""Grid cell vulnerability models for areas without a population raster or flood maps.

Every fifth diagonal of the grid is held out, so the train/test split is deterministic and covers every city.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import CELL_COLUMNS, cell_centre
from riskfuse.lake import Lake, materialize_with_metrics
from riskfuse.plans.grid.cells import score_cells_from_dir
from riskfuse.plans.grid.density import count_nodes_per_cell
from riskfuse.plans.grid.risk_maps import HIGH_RISK_UVI
from riskfuse.plans.models.training import fit_and_save, root_mean_square, with_features
from riskfuse.sources.tables import read_table

log = logging.getLogger(__name__)

_EXAMPLE_COLUMNS = ["lat_round", "lon_round", "held_out", "label"]

# Large enough to keep the fit well defined when a feature is constant, small enough for negligible bias.
_RIDGE_PENALTY = 1e-4


def _build_examples(
    cells: DataFrame, nodes: DataFrame, label: Column
) -> tuple[DataFrame, float | None]:
    """Return the scored cells with labels and features, and the mean training label (None if there is none)."""
    held_out = (F.col("cell_row") + F.col("cell_col")) % 5 == 0
    examples = (
        cells.filter(F.isnotnull("uvi"))
        .join(count_nodes_per_cell(nodes), CELL_COLUMNS, "left")
        .fillna(0, ["nodes", "facilities"])
        .select("*", *cell_centre(), held_out.alias("held_out"), label.alias("label"))
        .select(*_EXAMPLE_COLUMNS, "rainfall", "flood_zone", "nodes", "facilities")
    )
    training_label = F.when(~F.col("held_out"), F.col("label").cast("double"))
    examples, metrics = materialize_with_metrics(examples, mean=F.avg(training_label))
    return examples, metrics["mean"]


def estimate_vulnerability(
    cells: DataFrame, nodes: DataFrame, folder: str
) -> DataFrame:
    """Fit a regression for ``log(1 + uvi)`` without population features, save it, and predict for every cell.

    The index is a product, so the label is approximately linear in the logarithms of its factors
    when none of them is zero. Map node density is used as a proxy for population density.
    """
    examples, baseline = _build_examples(cells, nodes, F.log1p("uvi"))
    if baseline is None:
        log.warning("there are no cells to learn from, so every estimate is 0")
        return examples.select(*_EXAMPLE_COLUMNS, F.lit(0.0).alias("prediction"))
    hazard = F.col("rainfall") * F.col("flood_zone")
    terms = [F.lit(1.0), F.log(hazard), F.log1p("nodes"), F.log1p("facilities")]
    examples = with_features(
        examples, [F.when(hazard > 0, term).otherwise(0.0) for term in terms]
    )
    train_df = examples.filter("NOT held_out AND label IS NOT NULL")
    scored = fit_and_save(
        LinearRegression(regParam=_RIDGE_PENALTY), train_df, folder
    ).transform(examples)

    rmse_exprs = [
        root_mean_square(F.col("label") - estimate)
        for estimate in (F.col("prediction"), baseline)
    ]
    log.info(
        "held-out RMSE: %s; of the training mean: %s",
        *scored.filter("held_out").agg(*rmse_exprs).first()
    )
    return scored.select(*_EXAMPLE_COLUMNS, "prediction")


def estimate_high_risk(
    cells: DataFrame, nodes: DataFrame, folder: str, min_uvi: float = HIGH_RISK_UVI
) -> DataFrame:
    """Fit a classifier for ``uvi >= min_uvi`` on rainfall and map features only, save it, and score every cell."""
    examples, positive_rate = _build_examples(cells, nodes, F.col("uvi") >= min_uvi)
    if positive_rate in (None, 0.0, 1.0):
        log.warning(
            "the training cells do not show both classes, so no classifier is fitted"
        )
        return examples.select(
            *_EXAMPLE_COLUMNS, F.lit(positive_rate or 0.0).alias("probability")
        )
    feature_cols = [
        F.asinh(100 * F.col("rainfall")),
        F.log1p("nodes"),
        F.log1p("facilities"),
    ]
    examples = with_features(examples, feature_cols).withColumn(
        "target", F.col("label").cast("double")
    )
    estimator = LogisticRegression(
        labelCol="target", family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    scored = fit_and_save(estimator, examples.filter("NOT held_out"), folder).transform(
        examples
    )

    auc = BinaryClassificationEvaluator(labelCol="target").evaluate(
        scored.filter("held_out")
    )
    log.info("held-out area under the ROC curve: %s", auc)
    return scored.select(
        *_EXAMPLE_COLUMNS, vector_to_array("probability")[1].alias("probability")
    )


def vulnerability_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a cell's vulnerability from weather, flood and map data."""
    model_dir = Lake.at(spark, output_dir).model("vulnerability_regression")
    return estimate_vulnerability(
        score_cells_from_dir(spark, data_dir),
        read_table(spark, data_dir, "map_nodes"),
        model_dir,
    )


def high_risk_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify likely high-risk cells from weather and map data only."""
    model_dir = Lake.at(spark, output_dir).model("high_risk_classifier")
    return estimate_high_risk(
        score_cells_from_dir(spark, data_dir),
        read_table(spark, data_dir, "map_nodes"),
        model_dir,
    )
