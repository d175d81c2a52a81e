"""Fit per-symbol autoregressive weights that predict the next price from the previous five.

The squared error is a quadratic form in the weights. Spark aggregates its 15 distinct coefficients per
symbol, and only those are passed to the solver.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, pandas_udf

from tapewise.operators.signals import (
    HISTORY_SIZE,
    PREVIOUS_PRICE_COLUMNS,
    is_tradable,
    is_warm,
    moving_mean,
    with_previous_prices,
)
from tapewise.schemas import NUMBER, struct
from tapewise.sources.tables import write_parquet

# All prices in an example must be within this fraction of their mean, which filters out bad ticks.
MAX_SPREAD = 0.1
MIN_EXAMPLES = 30

# Regularization strength, applied to the squared distance from equal weights.
L2_PENALTY = 1e-4

FIT_RESULT_FIELDS = dict.fromkeys(
    [*(f"w{lag}" for lag in range(1, HISTORY_SIZE + 1)), "rmse", "equal_rmse"], NUMBER
)


def fit_weights(ticks: DataFrame) -> DataFrame:
    """Return weights that sum to 1, their RMSE and the equal-weight RMSE for each symbol with enough examples."""
    mean = col("mean")
    max_deviation = greatest(
        *(
            F.abs(col(price_col) - mean)
            for price_col in ("price", *PREVIOUS_PRICE_COLUMNS)
        )
    )
    errors = (
        with_previous_prices(ticks)
        .withColumn("mean", moving_mean())
        .where(is_warm() & is_tradable("mean") & (max_deviation <= MAX_SPREAD * mean))
        .select(
            "symbol",
            *(
                ((col("price") - col(lag_col)) / mean).alias(lag_col)
                for lag_col in PREVIOUS_PRICE_COLUMNS
            ),
        )
    )
    products = [
        F.sum(col(min(pair)) * col(max(pair)))
        for pair in product(PREVIOUS_PRICE_COLUMNS, repeat=2)
    ]
    return (
        errors.groupBy("symbol")
        .agg(count("*").alias("examples"), array(products).alias("products"))
        .where(col("examples") >= MIN_EXAMPLES)
        .withColumn(
            "fit",
            pandas_udf(_solve_ridge, struct(**FIT_RESULT_FIELDS))(
                "products", "examples"
            ),
        )
        .select("symbol", "examples", "fit.*")
    )


def write_weights(ticks: DataFrame, output_path: str) -> DataFrame:
    """Fit the weights, write them to a new table and return it."""
    return write_parquet(fit_weights(ticks), output_path)


def _solve_ridge(products: pd.Series, examples: pd.Series) -> pd.DataFrame:
    """Solve a linear system and normalize the weights. Since they sum to 1, the penalty reduces to a standard ridge term."""
    gram = np.stack(products).reshape(-1, HISTORY_SIZE, HISTORY_SIZE)
    weights = np.linalg.solve(
        gram + L2_PENALTY * np.eye(HISTORY_SIZE), np.ones((len(gram), HISTORY_SIZE, 1))
    )[:, :, 0]
    weights /= weights.sum(axis=1, keepdims=True)

    def rmse(candidate: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(np.einsum("si,sij,sj->s", candidate, gram, candidate), 0)
            / examples.to_numpy()
        )

    equal_weights = np.full_like(weights, 1 / HISTORY_SIZE)
    return pd.DataFrame(
        np.column_stack([weights, rmse(weights), rmse(equal_weights)]),
        columns=list(FIT_RESULT_FIELDS),
    )
