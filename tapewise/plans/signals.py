"""Signal queries and analyses over the tick archive. Non-finite values are reported as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewise.functions.numeric import (
    ieee_divide,
    classify_number,
    select_report_columns,
)
from tapewise.operators.exponential import compute_ema
from tapewise.operators.shared_cursor import legacy_signals
from tapewise.operators.signal_variants import despiked_signals, event_time_signals
from tapewise.operators.signals import is_sell_side, price_count, side, with_signals
from tapewise.reports import signals as reports
from tapewise.sources.tables import read_table


def tick_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with the zero-padded mean of its symbol's previous five prices and the number available."""
    signals = with_signals(read_table(spark, data_dir, "ticks"))
    return select_report_columns(
        signals,
        "seq",
        "symbol",
        "price",
        col("mean").alias("mean5"),
        price_count().alias("filled"),
    )


def tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's relative change from its moving average, and its trade side."""
    signals = with_signals(read_table(spark, data_dir, "ticks"))
    return select_report_columns(
        signals,
        "seq",
        "symbol",
        "price",
        "ts",
        "diff",
        classify_number("diff"),
        side().alias("side"),
    )


def shared_cursor_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's legacy shared-cursor signal, for auditing archived trading decisions."""
    signals = legacy_signals(read_table(spark, data_dir, "ticks"))
    return select_report_columns(
        signals, "seq", "symbol", "price", "slot", "diff", classify_number("diff"), "ts"
    )


def signals_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals over deduplicated ticks in event-time order, flagging side changes versus arrival order."""
    signals = event_time_signals(read_table(spark, data_dir, "ticks"))
    side_changed = (is_sell_side() != is_sell_side("arrival_diff")).alias(
        "side_changed"
    )
    return select_report_columns(
        signals, "seq", "symbol", "ts", "price", "diff", "arrival_diff", side_changed
    )


def signals_despiked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals excluding spikes, so that a bad price cannot trigger trades on its tick or the next five."""
    return select_report_columns(
        despiked_signals(read_table(spark, data_dir, "ticks")),
        "seq",
        "symbol",
        "price",
        "spike",
        "diff",
    )


def exponential_mean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each tradable price by the exponential moving average of earlier prices, which has no warm-up bias."""
    return compute_ema(read_table(spark, data_dir, "ticks")).withColumn(
        "ratio", ieee_divide("price", "level_before")
    )


def signal_side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals per symbol and day under the current and legacy side rules."""
    return reports.side_counts(read_table(spark, data_dir, "ticks"))


def shared_cursor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's legacy signals with those computed from its actual last five prices."""
    return reports.cursor_drift(read_table(spark, data_dir, "ticks"))


def signal_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strong signal counts across moving average windows of 3, 5, 10 and 20 ticks."""
    return reports.window_sweep(read_table(spark, data_dir, "ticks"))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns after 1, 5 and 20 ticks, bucketed by relative change."""
    return reports.forward_returns(read_table(spark, data_dir, "ticks"))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten symbols in each direction, ranked by their largest relative change."""
    return select_report_columns(
        reports.top_movers(read_table(spark, data_dir, "ticks"))
    )


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's runs of consecutive same-side signals, with their lengths."""
    return select_report_columns(
        reports.side_runs(read_table(spark, data_dir, "ticks"))
    )


def diff_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each symbol's relative changes, for tuning thresholds."""
    return reports.change_percentiles(read_table(spark, data_dir, "ticks"))
