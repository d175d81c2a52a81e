"""Shared classifier utilities: fit a logistic regression and save it with its holdout scores and metrics."""

import logging
import warnings
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, greatest, least, lit

from tapewise.functions.numeric import sum_in_order
from tapewise.functions.times import time_literal
from tapewise.models.convergence import ConvergenceError
from tapewise.sources.scratch import materialize
from tapewise.sources.tables import write_parquet

# Default train/holdout cutoff: models train on ticks before this timestamp and are evaluated on the rest.
TRAINING_END = datetime(2024, 5, 1)

MAX_ITERATIONS = 50
TOLERANCE = 1e-5

# Log odds are clamped to this magnitude so that a probability is never exactly 0 or 1.
MAX_LOG_ODDS = 30.0

log = logging.getLogger(__name__)


def is_training(training_end: datetime) -> Column:
    return col("ts") < time_literal(training_end)


def fit(
    examples: DataFrame, feature_cols: list[str], label_col: str, penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean label on low-cardinality features.

    Identical examples are first aggregated into one weighted row, so iteration cost does not grow with the
    data. One all-zero example is added per class, so the fit succeeds even if a class is absent.
    Emits a ``ConvergenceError`` warning if the iteration limit is reached.
    """
    example_counts = examples.groupBy(
        *feature_cols, col(label_col).cast("int").alias("label")
    ).count()
    zero_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        *(lit(0) for _ in feature_cols), "id", lit(1)
    )
    weighted = materialize(example_counts.union(zero_examples)).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    model = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(weighted)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the fit of {label_col} did not settle in {MAX_ITERATIONS} steps",
            ConvergenceError,
            stacklevel=2,
        )
    return model


def predict_probability(
    model: LogisticRegressionModel, feature_cols: list[str]
) -> Column:
    """Return the predicted probability as a native column expression, so scoring runs in Spark's generated code."""
    terms = (
        col(feature) * weight
        for feature, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    )
    log_odds = greatest(
        least(sum_in_order(terms) + model.intercept, lit(MAX_LOG_ODDS)),
        lit(-MAX_LOG_ODDS),
    )
    return 1 / (1 + exp(-log_odds))


class ModelArtifacts:
    """Artifacts of one training run: ``model``, ``scores`` and ``quality``. Each run requires a new directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save_model(self, model: LogisticRegressionModel) -> None:
        model.save(f"{self.path}/model")

    def load_model(self) -> LogisticRegressionModel:
        return LogisticRegressionModel.load(f"{self.path}/model")

    def save_scores(self, scores: DataFrame) -> DataFrame:
        return write_parquet(scores, f"{self.path}/scores")

    def save_quality(self, metrics: Mapping[str, float | None]) -> None:
        log.info("held-out quality of %s: %s", self.path, metrics)
        metric_cols = [
            lit(value).cast("double").alias(name) for name, value in metrics.items()
        ]
        self.spark.range(0, 1, 1, 1).select(*metric_cols).write.json(
            f"{self.path}/quality", ignoreNullFields=False
        )

    def quality(self) -> dict[str, float | None]:
        return self.spark.read.json(f"{self.path}/quality").first().asDict()
