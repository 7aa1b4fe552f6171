"""Shared helpers for feature assembly, model persistence and evaluation."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, feature_cols: Sequence[Column | str]) -> DataFrame:
    """Assemble ``feature_cols`` into a ``features`` vector column."""
    return df.withColumn(
        "features", array_to_vector(F.array(*feature_cols).cast("array<double>"))
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, model_dir: str) -> Model:
    """Fit, save and reload a model, so that scoring uses exactly what was persisted."""
    model = estimator.fit(train_df)
    model.write().overwrite().save(model_dir)
    return type(model).load(model_dir)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))
