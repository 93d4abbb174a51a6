"""Linear models shared by forecasting and uplift estimation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, coalesce, col, exp, lit

from playtally.operators.frames import literal_frame
from playtally.runtime import persisted

PROBABILITY, AMOUNT = "binomial", "gaussian"
RIDGE_PENALTY = 0.003
INTERCEPT = "intercept"
MODEL_COLUMNS = {"family": "string", "feature": "string", "weight": "double"}

Features = Mapping[str, Column]


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(array(*map(_to_double_or_zero, features)))


@dataclass(frozen=True)
class LinearModel:
    """Model weights by feature name, stored as a table and applied as a column expression."""

    family: str
    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Features) -> Column:
        """Return the predicted probability or amount for each row."""
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.weights.items()
        )
        linear_predictor = sum(terms, lit(self.intercept))
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == PROBABILITY
            else linear_predictor
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per weight, including the intercept."""
        rows = [
            {"family": self.family, "feature": name, "weight": weight}
            for name, weight in {INTERCEPT: self.intercept, **self.weights}.items()
        ]
        return literal_frame(spark, rows, MODEL_COLUMNS)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by `to_frame`."""
        rows = df.collect()
        weights = {row.feature: row.weight for row in rows}
        return cls(rows[0].family, weights.pop(INTERCEPT), weights)


def fit_linear(
    examples: DataFrame, features: Features, label: Column, family: str
) -> LinearModel:
    """Fit a ridge-penalised logistic or linear model.

    Newton's method needs only a few passes, each aggregating the examples into one
    feature-by-feature matrix. As in Laplace smoothing, one all-zero example is added per label, so
    fitting succeeds even when the training data is empty or contains a single class.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        array_to_vector(array_repeat(lit(0.0), len(features))).alias("features"),
        col("id").cast("double").alias("label"),
    )
    observed = examples.select(feature_vector(features.values()), label.cast("double"))
    with persisted(prior.union(observed)) as training_data:
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            training_data
        )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(family, model.intercept, weights)
