"""Models trained on the tick archive. Artifacts are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.models.bad_prints import train_bad_prints
from tapewise.models.calibration import calibrate_thresholds
from tapewise.models.next_move import train_next_move
from tapewise.models.symbol_kinds import cluster_symbols
from tapewise.models.walk_forward import tune_thresholds
from tapewise.models.weights import write_weights
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table, read_tables


def symbol_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each symbol's buy threshold to just above its typical price changes, excluding outliers."""
    return calibrate_thresholds(read_table(spark, data_dir, "ticks"))


def walk_forward_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each account's thresholds on an expanding window of days and evaluate their profit on the next day."""
    return tune_thresholds(
        *read_tables(spark, data_dir, "ticks", "user_settings", "positions")
    )


def moving_mean_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-symbol weights on the previous five prices to predict the next price better than equal weights."""
    return write_weights(
        read_table(spark, data_dir, "ticks"),
        f"{create_scratch_dir(spark, 'fit')}/weights",
    )


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters by price level and volatility."""
    return cluster_symbols(read_table(spark, data_dir, "ticks"))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict, for each held-out tick, the probability that its symbol's next price is higher."""
    return train_next_move(
        read_table(spark, data_dir, "ticks"), create_scratch_dir(spark, "next-move")
    )


def bad_print_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score how likely each held-out tick is to be a bad print (an erroneous price)."""
    return train_bad_prints(
        *read_tables(spark, data_dir, "ticks", "tick_reviews"),
        create_scratch_dir(spark, "bad-prints"),
    )
