"""Cluster symbols by price level and volatility, so that thresholds can be set per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, median, stddev_pop, struct

from tapewise.models.kmeans import with_clusters
from tapewise.operators.medians import exact_medians
from tapewise.operators.signals import arrival_order, is_tradable, with_previous_prices
from tapewise.sources.scratch import materialize

NUM_CLUSTERS = 3
MIN_TICKS = 30

# Added before taking the logarithm, since a constant-price symbol has zero volatility.
VOLATILITY_FLOOR = 0.001

FEATURES = ["level", "jumpiness"]


def compute_symbol_features(ticks: DataFrame) -> DataFrame:
    """Compute the median price and median absolute tick-to-tick return for each symbol with enough tradable ticks."""
    tradable = ticks.filter(is_tradable())
    order = arrival_order(tradable)
    tick_features = with_previous_prices(tradable, order, count=1).select(
        "symbol",
        col("price").alias("level"),
        (F.abs(col("price") - col("p1")) / col("p1")).alias("jumpiness"),
    )
    tick_count = count("*").alias("tick_count")
    is_hot = order.hot.is_hot()
    symbol_features = (
        tick_features.filter(~is_hot)
        .groupBy("symbol")
        .agg(tick_count, *(median(name).alias(name) for name in FEATURES))
    )
    if order.hot:
        hot_ticks = materialize(tick_features.filter(is_hot))
        medians = exact_medians(
            hot_ticks.unpivot("symbol", FEATURES, "trait", "value"),
            ["symbol", "trait"],
            "value",
        )
        hot_features = medians.groupBy("symbol").pivot("trait", FEATURES).max("median")
        symbol_features = symbol_features.unionByName(
            hot_ticks.groupBy("symbol").agg(tick_count).join(hot_features, "symbol")
        )
    return symbol_features.filter(col("tick_count") >= MIN_TICKS)


def cluster_symbols(ticks: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each symbol's features and ``cluster_id``, with clusters numbered by ascending price level."""
    axes = {"x": log("level"), "y": log(col("jumpiness") + VOLATILITY_FLOOR)}
    points = materialize(compute_symbol_features(ticks)).withColumns(axes)
    axis_stats = points.agg(
        *(struct(avg(axis), stddev_pop(axis)) for axis in axes)
    ).first()
    standardized = {
        axis: (col(axis) - mean) / stddev if stddev else lit(0.0)
        for axis, (mean, stddev) in zip(axes, axis_stats)
    }
    return with_clusters(points.withColumns(standardized), num_clusters).drop(*axes)
