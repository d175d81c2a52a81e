"""Train a classifier on reviewed ticks to detect bad prints (erroneous prices) as they arrive."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

from tapewise.functions.numeric import (
    as_column,
    ieee_divide,
    is_finite,
    median_of_five,
    or_zero,
)
from tapewise.models.logistic import (
    TRAINING_END,
    ModelArtifacts,
    fit,
    is_training,
    predict_probability,
)
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.signals import PREVIOUS_PRICE_COLUMNS, with_previous_prices
from tapewise.sources.scratch import materialize, scratch_scope

REG_PARAM = 0.02

# Features are scaled to equal 0.5 at this relative distance and approach 1 beyond it.
NOTABLE_DISTANCE = 0.03
FEATURE_DECIMALS = 2

FEATURES = ["from_previous", "from_median", "from_nearest"]


@scratch_scope()
def train_bad_prints(
    ticks: DataFrame,
    reviews: DataFrame,
    output: str,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on the labelled ticks before ``training_end``, and return all later ticks with ``label`` and ``score``.

    A tick is labelled bad if any review flags it. Saves the model and its held-out ROC AUC, along
    with the AUC of a baseline that uses only the relative change from the previous price.
    """
    features = _with_features(ticks).withColumn("training", is_training(training_end))
    features = materialize(
        features.select("seq", "symbol", "training", "step", *FEATURES)
    )
    labels = materialize(
        reviews.dropna(subset="bad").groupBy("seq").agg(bool_or("bad").alias("label"))
    )
    rounded_features = {
        feature: F.round(feature, FEATURE_DECIMALS) for feature in FEATURES
    }

    artifacts = ModelArtifacts(ticks.sparkSession, output)
    model = fit(
        features.filter("training").join(labels, "seq").withColumns(rounded_features),
        FEATURES,
        "label",
        REG_PARAM,
    )
    artifacts.save_model(model)
    held_out = features.filter("NOT training").join(labels, "seq", "left")
    scores = artifacts.save_scores(
        held_out.select(
            "seq",
            "symbol",
            "label",
            predict_probability(model, FEATURES).alias("score"),
            "step",
        )
    )
    artifacts.save_quality(
        _compute_auc_scores(
            scores.dropna(subset="label"), auc="score", baseline_auc="step"
        )
    )
    return scores.drop("step")


def score_bad_prints(ticks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return a ``score`` from 0 to 1 for every tick, using only that tick and earlier ticks of the same symbol."""
    return _with_features(ticks).select(
        "seq", "symbol", predict_probability(model, FEATURES).alias("score")
    )


def _with_features(ticks: DataFrame) -> DataFrame:
    """Add the scaled distances from the previous price and from the median and nearest recent prices.

    The tick after a bad print is also far from the previous price, but not from the median or the nearest one.
    """
    median_price = median_of_five(
        *(coalesce(price, "p1") for price in PREVIOUS_PRICE_COLUMNS)
    )
    distances = dict(
        zip(
            FEATURES,
            [
                _relative_distance("p1"),
                _relative_distance("usual"),
                least(*map(_relative_distance, PREVIOUS_PRICE_COLUMNS)),
            ],
        )
    )
    scaled_features = {
        feature: when(
            is_finite("price"), 1 - 1 / (1 + or_zero(feature) / NOTABLE_DISTANCE)
        ).otherwise(1.0)
        for feature in FEATURES
    }
    ticks_with_distances = (
        with_previous_prices(ticks)
        .withColumn("usual", median_price)
        .withColumns(distances)
    )
    return ticks_with_distances.withColumns(
        {"step": or_zero("from_previous"), **scaled_features}
    )


def _relative_distance(other: Column | str) -> Column:
    """Return the relative distance of ``price`` from ``other``: null if either is null, infinity instead of NaN."""
    return nanvl(
        F.abs(ieee_divide(col("price") - as_column(other), other)), lit(math.inf)
    )


def _compute_auc_scores(
    labelled: DataFrame, **score_columns: str
) -> dict[str, float | None]:
    """Compute each score column's ROC AUC: the probability that a bad print outranks a valid tick. Ties count half."""
    aliased = labelled.select(
        "label", *(col(column).alias(name) for name, column in score_columns.items())
    )
    counts = materialize(
        aliased.unpivot("label", list(score_columns), "measure", "value")
        .groupBy("measure", "value")
        .agg(
            count_if("label").cast("double").alias("bad"),
            count_if(~col("label")).alias("sound"),
        )
    )
    cumulative_counts = KeyedOrder.measure(counts, ["measure"], "value").with_running(
        counts, sound_to=("sum", "sound")
    )
    u_statistic = F.sum(col("bad") * (col("sound_to") - col("sound") / 2))
    auc_scores = cumulative_counts.groupBy("measure").agg(
        try_divide(u_statistic, F.sum("bad") * F.sum("sound"))
    )
    return dict.fromkeys(score_columns) | dict(auc_scores.collect())
