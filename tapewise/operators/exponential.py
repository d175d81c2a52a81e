"""Exponential moving average (EMA) over each symbol's full price history.

The EMA is a linear recurrence, so a hot symbol need not be scanned in a single task: each split is
aggregated independently, the partial aggregates are chained, and each split is seeded with the preceding EMA.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, row_number

from tapewise.operators.hot_keys import SPLIT_ID
from tapewise.operators.scanning import Batches, scan_groups
from tapewise.operators.signals import arrival_order, is_tradable
from tapewise.schemas import INT, LONG, NUMBER, TEXT, struct

# Smoothing factor (the weight of the latest price); the standard value for a five-tick EMA.
EMA_ALPHA = 1 / 3

EMA_SCHEMA = struct(seq=LONG, symbol=TEXT, price=NUMBER, level_before=NUMBER)
EMA_SEED_SCHEMA = struct(symbol=TEXT, **{SPLIT_ID: INT}, price=NUMBER)


def compute_ema(ticks: DataFrame, weight: float = EMA_ALPHA) -> DataFrame:
    """Return ticks with a finite positive price and the prior EMA (``level_before``), seeded with the first price."""
    hot_keys = arrival_order(ticks).hot
    prices = hot_keys.with_piece(
        ticks.where(is_tradable()).select("seq", "symbol", "price")
    )
    if hot_keys:
        prices = prices.unionByName(
            _compute_ema_seeds(prices.where(hot_keys.is_hot()), weight),
            allowMissingColumns=True,
        )
    ema_rows = scan_groups(
        prices, ["symbol", SPLIT_ID], "seq", partial(_scan_ema, weight), EMA_SCHEMA
    )
    return ema_rows.where(col("seq").isNotNull())


def _compute_ema_seeds(prices: DataFrame, weight: float) -> DataFrame:
    """Return the starting EMA of each split after a symbol's first, as a price row without ``seq`` that sorts first."""
    age = (
        row_number().over(Window.partitionBy("symbol", SPLIT_ID).orderBy(desc("seq")))
        - 1
    )
    split_stats = (
        prices.withColumn("share", weight * F.pow(1 - weight, age))
        .groupBy("symbol", SPLIT_ID)
        .agg(
            min_by("price", "seq").alias("first_price"),
            F.pow(1 - weight, count("*")).alias("retained"),
            F.sum(col("share") * col("price")).alias("added"),
        )
    )
    return scan_groups(
        split_stats, ["symbol"], SPLIT_ID, _propagate_ema_seeds, EMA_SEED_SCHEMA
    ).dropna()


def _propagate_ema_seeds(pieces: Batches) -> Batches:
    ema = None
    for batch in pieces:
        seeds = []
        for split in batch.to_pylist():
            seeds.append(ema)
            ema = (split["first_price"] if ema is None else ema) * split[
                "retained"
            ] + split["added"]
        yield batch.select(["symbol", SPLIT_ID]).append_column(
            "price", pa.array(seeds, pa.float64())
        )


def _scan_ema(weight: float, prices: Batches) -> Batches:
    ema = np.nan
    for batch in prices:
        ema_values = (
            pd.Series(np.append(ema, batch["price"]))
            .ewm(alpha=weight, adjust=False)
            .mean()
            .to_numpy()
        )
        ema = ema_values[-1]
        prior_ema = pa.array(ema_values[:-1], from_pandas=True)
        yield batch.select(["seq", "symbol", "price"]).append_column(
            "level_before", prior_ema
        )
