"""Linear models fitted with MLlib and applied as native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import timestamp_at
from twinclock.settings import Settings

TRAIN = "train"
TEST = "test"


def split_by_time(time_column: str, settings: Settings) -> Column:
    return F.when(
        F.col(time_column) < timestamp_at(settings.holdout_from), TRAIN
    ).otherwise(TEST)


def fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit on ``train_df`` and return the intercept plus the weighted sum of the features."""
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    terms = [
        weight * feature for weight, feature in zip(weights, features, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))
