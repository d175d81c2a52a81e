"""Account statements and audits of booked trades and positions. Non-finite values are reported as null."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.numeric import select_report_columns
from tapewise.jobs.trade_log import TraderSummaries, write_deduplicated
from tapewise.reports import trades as reports
from tapewise.reports.positions import portfolio_values
from tapewise.reports.risk import value_at_risk
from tapewise.schemas import TRADE_REPORT_COLUMNS
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table, read_tables


def trade_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trade log without the duplicates caused by retried inserts, and return it."""
    deduplicated = write_deduplicated(
        read_table(spark, data_dir, "trade_log"),
        f"{create_scratch_dir(spark, 'cleaned')}/trades",
    )
    return select_report_columns(deduplicated, *TRADE_REPORT_COLUMNS, "copies")


def trade_position_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile buys in the trade log against positions and return the mismatches."""
    return select_report_columns(
        reports.unreconciled_buys(
            *read_tables(spark, data_dir, "trade_log", "positions")
        )
    )


def trade_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each booked cost against the market price at the time of the trade."""
    return select_report_columns(
        reports.cost_audit(*read_tables(spark, data_dir, "trade_log", "ticks"))
    )


def user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily account statements with running totals."""
    return reports.daily_statements(
        *read_tables(spark, data_dir, "trade_log", "user_settings")
    )


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading volume by day and symbol, with daily, per-symbol and grand totals."""
    return reports.volume_summary(read_table(spark, data_dir, "trade_log"))


def oversold_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that sold more of a symbol than they had bought, which happens when positions are never closed."""
    return reports.short_holdings(read_table(spark, data_dir, "trade_log"))


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sold units to purchase lots in FIFO order, with the cost and proceeds for computing realized gains."""
    return select_report_columns(
        reports.realized_lots(*read_tables(spark, data_dir, "trade_log", "ticks"))
    )


def daily_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each account's positions to market at each day's last known prices."""
    return portfolio_values(*read_tables(spark, data_dir, "ticks", "positions"))


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-hour historical value at risk from the archive's hourly returns."""
    return value_at_risk(*read_tables(spark, data_dir, "ticks", "positions"))


def distinct_traders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of each symbol's traders and use them to estimate daily and cumulative distinct counts."""
    summaries = TraderSummaries(spark, create_scratch_dir(spark, "traders"))
    summaries.add(read_table(spark, data_dir, "trade_log"), load="history")
    return summaries.estimates()
