"""Queries that replay recorded tables through the streaming jobs.

Each job runs in a scratch directory, is stopped and resumed between loads, and returns its main output table.
Non-finite values are reported as null.
"""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.numeric import classify_number, select_report_columns
from tapewise.jobs.trading import Book
from tapewise.schemas import TRADE_REPORT_COLUMNS
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table, read_tables
from tapewise.streaming.alerts import BurstJob, ReversalJob, SilenceJob
from tapewise.streaming.job import StreamJob
from tapewise.streaming.replay import replay, replay_with_changes
from tapewise.streaming.signals import (
    DeduplicatedSignalJob,
    ExpiringSignalJob,
    SharedCursorJob,
    SignalJob,
)
from tapewise.streaming.symbol_state import SymbolStateJob
from tapewise.streaming.totals import HoldingsJob, PriceBarJob, SignalWindowJob
from tapewise.streaming.trading import LiveSettingsBuyJob, TradingJob


def signal_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's relative change from the mean of its symbol's previous five prices."""
    signals = _replay_feed(spark, data_dir, SignalJob)
    return select_report_columns(
        signals, "seq", "symbol", "price", "diff", classify_number("diff"), "ts"
    )


def signal_stream_job_shared_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's legacy signal, computed with one ring buffer cursor shared by all symbols."""
    signals = _replay_feed(spark, data_dir, SharedCursorJob)
    return select_report_columns(
        signals, "seq", "symbol", "price", "slot", "diff", classify_number("diff"), "ts"
    )


def stream_deduplicated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals after deduplicating retried feed lines."""
    signals = _replay_feed(spark, data_dir, DeduplicatedSignalJob)
    return select_report_columns(
        signals, "seq", "symbol", "price", "ts", "diff", classify_number("diff")
    )


def stream_signals_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals without warm-up bias, expiring stale prices from state."""
    signals = _replay_feed(spark, data_dir, ExpiringSignalJob)
    return select_report_columns(
        signals, "seq", "symbol", "price", "filled", "expired", "diff"
    )


def trading_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buys and sells triggered by the feed, starting from the stored positions."""
    lines, accounts, positions = read_tables(
        spark, data_dir, "tick_lines", "user_settings", "positions"
    )
    output_dir = create_scratch_dir(spark, "trading")
    job = TradingJob(
        spark,
        output_dir,
        lambda: accounts,
        Book.in_folder(spark, output_dir).start_from(positions),
    )
    return select_report_columns(replay(job, lines), *TRADE_REPORT_COLUMNS)


def stream_buys_live_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buys using the settings as of each line's arrival time, reading settings changes as a second stream."""
    lines, accounts, changes = read_tables(
        spark, data_dir, "tick_lines", "user_settings", "settings_changes"
    )
    job = LiveSettingsBuyJob(spark, create_scratch_dir(spark, "live-buys"), accounts)
    return select_report_columns(
        replay_with_changes(job, lines, changes).drop("received_at")
    )


def stream_symbol_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last five prices and the moving average that its next price will be compared with."""
    return select_report_columns(_replay_feed(spark, data_dir, SymbolStateJob))


def stream_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's buy-side and sell-side signals in one-hour sliding windows, dropping late data."""
    return _replay_feed(spark, data_dir, SignalWindowJob)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute OHLC bars per symbol, updated as late data arrives."""
    return _replay_feed(spark, data_dir, PriceBarJob)


def stream_signal_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize strong signals into bursts, so that each price event raises a single alert."""
    return _replay_feed(spark, data_dir, BurstJob)


def stream_signal_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each strong rise to the first strong drop within 30 minutes to detect false breakouts."""
    return select_report_columns(_replay_feed(spark, data_dir, ReversalJob))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over two hours in each symbol's feed, which leave its moving average stale."""
    return select_report_columns(_replay_feed(spark, data_dir, SilenceJob))


def stream_holdings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade log and return net holdings per account and symbol."""
    return replay(
        HoldingsJob(spark, create_scratch_dir(spark, "holdings")),
        read_table(spark, data_dir, "trade_log"),
    )


def _replay_feed(spark: SparkSession, data_dir: str, job: type[StreamJob]) -> DataFrame:
    return replay(
        job(spark, create_scratch_dir(spark, job.__name__)),
        read_table(spark, data_dir, "tick_lines"),
    )
