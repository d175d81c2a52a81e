"""Suggest a buy threshold per symbol by sigma clipping: iteratively remove outliers until none remain.

A non-hot symbol is clipped in a single task. For a hot (skewed) symbol, the task receives individual
values for the two tails only, and one aggregated bin for the central range. This is exact until a clip
bound falls inside the central bin; Spark then applies the bounds and re-aggregates the remaining values.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    try_element_at,
    var_pop,
)

from tapewise.operators.signals import arrival_order, is_settled, with_signals
from tapewise.schemas import FLAG, LONG, NUMBER, TEXT, struct
from tapewise.sources.scratch import materialize

MAX_DEVIATIONS = 3.5
MIN_VALUES = 30
SAMPLES_PER_TAIL = 16

# Each bin holds summary statistics for one or more values.
BIN_COLUMNS = ("low", "high", "count", "mean", "variance")

CLIP_RESULT_SCHEMA = struct(
    symbol=TEXT,
    total=LONG,
    kept=LONG,
    rounds=LONG,
    mean=NUMBER,
    deviation=NUMBER,
    lower=NUMBER,
    upper=NUMBER,
    finished=FLAG,
)


def calibrate_thresholds(ticks: DataFrame) -> DataFrame:
    """Return the ``threshold`` and the kept and discarded counts for each symbol with enough settled price changes."""
    order = arrival_order(ticks)
    values = with_signals(ticks, order).filter(is_settled()).select("symbol", "diff")
    if order.hot:
        values = materialize(values)
    clip_results = (
        values.filter(~order.hot.is_hot())
        .groupBy("symbol")
        .applyInArrow(_sigma_clip_values, CLIP_RESULT_SCHEMA)
    )
    if order.hot:
        clip_results = clip_results.unionByName(
            _sigma_clip_hot_symbols(
                values.filter(order.hot.is_hot()), order.hot.share_rows / 2
            )
        )
    return clip_results.filter(col("total") >= MIN_VALUES).select(
        "symbol",
        "kept",
        (col("total") - col("kept")).alias("discarded"),
        col("rounds").cast("int"),
        "deviation",
        (col("mean") + MAX_DEVIATIONS * col("deviation")).alias("threshold"),
    )


def _sigma_clip_hot_symbols(values: DataFrame, tail_rows: float) -> DataFrame:
    """Sigma-clip the hot symbols. Their count is bounded, so one row per symbol is safe to broadcast."""
    pass_results, remaining = [], values
    while True:
        pass_results.append(
            materialize(
                _build_bins(remaining, tail_rows)
                .groupBy("symbol")
                .applyInArrow(_sigma_clip_bins, CLIP_RESULT_SCHEMA)
            )
        )
        unfinished = (
            pass_results[-1].filter(~col("finished")).select("symbol", "lower", "upper")
        )
        if unfinished.isEmpty():
            break
        remaining = values.join(broadcast(unfinished), "symbol").filter(
            "diff BETWEEN lower AND upper"
        )

    cross_pass_aggs = {"total": F.max("total"), "rounds": F.sum("rounds")}
    agg_exprs = (
        cross_pass_aggs.get(name, max_by(name, "finished")).alias(name)
        for name in CLIP_RESULT_SCHEMA.names[1:]
    )
    return reduce(DataFrame.union, pass_results).groupBy("symbol").agg(*agg_exprs)


def _build_bins(values: DataFrame, tail_rows: float) -> DataFrame:
    """Bin each symbol's values: one bin per distinct value in each tail of about ``tail_rows`` rows, and one for the rest."""
    sample = values.sample(fraction=min(1.0, SAMPLES_PER_TAIL / tail_rows), seed=0)
    sorted_diffs = sort_array(collect_list("diff"))
    central_bounds = sample.groupBy("symbol").agg(
        try_element_at(sorted_diffs, lit(SAMPLES_PER_TAIL)).alias("bulk_from"),
        try_element_at(sorted_diffs, lit(-SAMPLES_PER_TAIL)).alias("bulk_to"),
    )
    return (
        values.join(broadcast(central_bounds), "symbol", "left")
        .groupBy("symbol", expr("IF(diff BETWEEN bulk_from AND bulk_to, NULL, diff)"))
        .agg(
            *(
                agg_func("diff").alias(name)
                for agg_func, name in zip(
                    (F.min, F.max, count, avg, var_pop), BIN_COLUMNS
                )
            )
        )
        .select("symbol", *BIN_COLUMNS)
    )


def _sigma_clip_values(values: pa.Table) -> pa.Table:
    distinct, counts = np.unique(values["diff"].to_numpy(), return_counts=True)
    return _sigma_clip(
        values["symbol"][0].as_py(),
        np.array([distinct, distinct, counts, distinct, np.zeros(len(counts))]),
    )


def _sigma_clip_bins(cells: pa.Table) -> pa.Table:
    return _sigma_clip(
        cells["symbol"][0].as_py(),
        np.array([cells[name].to_numpy() for name in BIN_COLUMNS]),
    )


def _sigma_clip(symbol: str, cells: np.ndarray) -> pa.Table:
    """Clip until no outliers remain, or until a clip bound falls inside a bin and must be applied in Spark."""
    total = cells[BIN_COLUMNS.index("count")].sum()
    iterations = 0
    while True:
        low, high, counts, means, variances = cells
        all_equal = low.min() == high.max()
        mean = low[0] if all_equal else np.average(means, weights=counts)
        stddev = (
            0.0
            if all_equal
            else np.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
        )
        lower = mean - MAX_DEVIATIONS * stddev
        upper = mean + MAX_DEVIATIONS * stddev
        outlier_mask = (low < lower) | (high > upper)
        iterations += int(outlier_mask.any())
        if not outlier_mask.any() or (low < high)[outlier_mask].any():
            break
        cells = cells[:, ~outlier_mask]
    bounds = max(low.min(), lower), min(high.max(), upper)
    result = (
        symbol,
        int(total),
        int(counts.sum()),
        iterations,
        mean,
        stddev,
        *bounds,
        not outlier_mask.any(),
    )
    return pa.table([[value] for value in result], CLIP_RESULT_SCHEMA.names)
