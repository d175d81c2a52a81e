"""Predict the probability that a symbol's next tick is higher, based on its recent prices."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from tapewise.functions.numeric import sum_in_order, finite_or_null, is_finite, or_zero
from tapewise.models.logistic import (
    TRAINING_END,
    ModelArtifacts,
    fit,
    is_training,
    predict_probability,
)
from tapewise.operators.signals import (
    HISTORY_SIZE,
    PREVIOUS_PRICE_COLUMNS,
    arrival_order,
    is_tradable,
    is_warm,
    moving_mean,
    previous_prices,
    with_previous_prices,
)
from tapewise.sources.scratch import materialize, scratch_scope

REG_PARAM = 0.005

# The price's deviation from the moving mean is quantized in units of 1/STRETCH_STEPS of the recent range.
STRETCH_STEPS = 8

FEATURES = [
    *(f"under_{count}" for count in range(1, HISTORY_SIZE + 1)),
    "stepped_up",
    "stepped_down",
    "flat",
    "stretch",
]


@scratch_scope()
def train_next_move(
    ticks: DataFrame, output: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on examples before ``training_end`` and return the holdout examples with ``rose`` and ``p_rise``.

    Saves the model, its holdout log loss, and the log loss of a baseline that uses only the number
    of previous prices above the current price.
    """
    with_lag_lead = arrival_order(ticks).with_neighbours(
        ticks,
        lambda window: previous_prices(window) | {"next": lead("price").over(window)},
        HISTORY_SIZE,
        ahead=1,
    )
    labelled = with_lag_lead.filter(is_tradable("next")).withColumns(
        {"rose": col("next") > col("price"), "training": is_training(training_end)}
    )
    examples = materialize(_with_features(labelled, "rose", "training"))
    training = examples.filter("training")
    holdout = examples.filter("NOT training")

    artifacts = ModelArtifacts(ticks.sparkSession, output)
    model = fit(training, FEATURES, "rose", REG_PARAM)
    artifacts.save_model(model)
    scored = holdout.withColumn("p_rise", predict_probability(model, FEATURES))
    losses = _log_loss(col("p_rise")).alias("log_loss"), _log_loss(
        _baseline_probability(training)
    ).alias("baseline_log_loss")
    artifacts.save_quality(scored.agg(*losses).first().asDict())
    return artifacts.save_scores(scored.select("seq", "symbol", "rose", "p_rise"))


def score_next_move(ticks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return ``p_rise`` for each tradable tick whose five preceding ticks are tradable, including a symbol's last tick."""
    features = _with_features(with_previous_prices(ticks))
    return features.select(
        "seq", "symbol", predict_probability(model, FEATURES).alias("p_rise")
    )


def _with_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    price = col("price")
    min_price = least("price", *PREVIOUS_PRICE_COLUMNS)
    max_price = greatest("price", *PREVIOUS_PRICE_COLUMNS)
    higher_count = sum_in_order(
        (col(lag_col) > price).cast("int") for lag_col in PREVIOUS_PRICE_COLUMNS
    )
    normalized_deviation = or_zero(
        finite_or_null(try_divide(price - moving_mean(), max_price - min_price))
    )
    feature_exprs = [
        *(col("higher") >= count for count in range(1, HISTORY_SIZE + 1)),
        price > col("p1"),
        price < col("p1"),
        min_price == max_price,
        rint(normalized_deviation * STRETCH_STEPS),
    ]
    feature_cols = (
        expr.cast("int").alias(name) for name, expr in zip(FEATURES, feature_exprs)
    )
    return (
        df.filter(is_warm() & (min_price > 0) & is_finite(max_price))
        .withColumn("higher", higher_count)
        .select("seq", "symbol", *passthrough_cols, "higher", *feature_cols)
    )


def _baseline_probability(training: DataFrame) -> Column:
    rise_rates = dict(
        training.groupBy("higher")
        .agg((count_if("rose") + 1) / (F.count("*") + 2))
        .collect()
    )
    return get(
        lit(
            [
                rise_rates.get(higher_count, 0.5)
                for higher_count in range(HISTORY_SIZE + 1)
            ]
        ),
        "higher",
    )


def _log_loss(p_rise: Column) -> Column:
    return avg(-log(when(col("rose"), p_rise).otherwise(1 - p_rise)))
