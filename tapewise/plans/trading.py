"""Queries that apply the trading rules to the tick archive. Non-finite values are reported as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewise.functions.numeric import select_report_columns
from tapewise.jobs.restatement import Restatement
from tapewise.jobs.trading import BACKFILL_LOAD, STORED_LOAD, Book, backfill
from tapewise.operators.accounts import buying_versions
from tapewise.operators.buying import (
    buy_trades,
    match_buys,
    match_buys_legacy,
    opened_positions,
    unmatched_buys,
)
from tapewise.operators.ledgers import closed_loop_trades, daily_budget_buys
from tapewise.operators.selling import match_sells, match_sells_legacy, sell_trades
from tapewise.operators.signals import side, with_signals
from tapewise.reports import positions as reports
from tapewise.schemas import SIGNALS_SCHEMA, TRADE_REPORT_COLUMNS
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_tables


def trading_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a trading book from the archive in a scratch directory, and return its buys and sells."""
    return select_report_columns(
        backfill(spark, data_dir, create_scratch_dir(spark, "backfill")).trades.read(),
        *TRADE_REPORT_COLUMNS
    )


def trading_backfill_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with the legacy signals and matcher, for comparison with historically booked trades."""
    book = backfill(spark, data_dir, create_scratch_dir(spark, "backfill"), legacy=True)
    return select_report_columns(book.trades.read(), *TRADE_REPORT_COLUMNS)


def trade_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades to cancel or book after correcting archived prices with later quotes."""
    lines, *archive_tables = read_tables(
        spark, data_dir, "tick_lines", "ticks", "user_settings", "positions"
    )
    restatement = Restatement(
        spark, create_scratch_dir(spark, "restatement"), *archive_tables
    )
    restatement.apply(lines)
    return restatement.adjustments.read()


def buy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a buy for each buy-side signal and account with a threshold below the change and funds above the price."""
    ticks, accounts = read_tables(spark, data_dir, "ticks", "user_settings")
    return select_report_columns(buy_trades(match_buys(with_signals(ticks), accounts)))


def buy_transactions_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy buys: the price's sign sets the side, one match per tick is skipped, cost is quantity * funds."""
    ticks, accounts = read_tables(spark, data_dir, "ticks", "user_settings")
    return select_report_columns(
        buy_trades(match_buys_legacy(with_signals(ticks), accounts))
    )


def buy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's buys to a copy of the stored positions, and return all positions with their origin."""
    ticks, accounts, positions = read_tables(
        spark, data_dir, "ticks", "user_settings", "positions"
    )
    positions_table = (
        Book.in_folder(spark, create_scratch_dir(spark, "positions"))
        .start_from(positions)
        .positions
    )
    new_positions = positions_table.append(
        opened_positions(match_buys(with_signals(ticks), accounts)), BACKFILL_LOAD
    )
    stored_positions = positions_table.read([STORED_LOAD]).select(
        lit("stored").alias("origin"), "*"
    )
    return select_report_columns(
        stored_positions.union(new_positions.select(lit("opened"), "*"))
    )


def buy_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy-side signals that match no account."""
    ticks, accounts = read_tables(spark, data_dir, "ticks", "user_settings")
    return select_report_columns(
        unmatched_buys(with_signals(ticks), accounts), *SIGNALS_SCHEMA.names
    )


def buys_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buys using each account's settings as of the tick's event time."""
    ticks, accounts, changes = read_tables(
        spark, data_dir, "ticks", "user_settings", "settings_changes"
    )
    buys = match_buys(
        with_signals(ticks), buying_versions(accounts, changes), as_of="ts"
    )
    return select_report_columns(
        buys, "seq", "uid", "symbol", "ts", "name", "change_id", "quantity", "cost"
    )


def sell_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sell for each price drop and earlier stored position in that symbol whose threshold exceeds the drop."""
    ticks, positions = read_tables(spark, data_dir, "ticks", "positions")
    return select_report_columns(
        sell_trades(match_sells(with_signals(ticks), positions), "position_seq")
    )


def sell_transactions_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy sells: only negative prices trigger a sell, and one match per tick is skipped."""
    ticks, positions = read_tables(spark, data_dir, "ticks", "positions")
    return select_report_columns(
        sell_trades(match_sells_legacy(with_signals(ticks), positions))
    )


def sell_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell-side signals that match no position, whether stored or opened by an earlier buy."""
    return select_report_columns(
        reports.unmatched_sell_signals(
            *read_tables(spark, data_dir, "ticks", "user_settings", "positions")
        )
    )


def position_first_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored position's first exit tick, its gain at that exit, and its total number of sells."""
    return select_report_columns(
        reports.first_exits(*read_tables(spark, data_dir, "ticks", "positions"))
    )


def stop_loss_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick at which each stored position would close if its threshold were applied as a stop loss."""
    return select_report_columns(
        reports.stop_losses(*read_tables(spark, data_dir, "ticks", "positions"))
    )


def trade_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trades of each kind a replay would write, to size the job before running it."""
    return reports.estimate_replay_volume(
        *read_tables(spark, data_dir, "ticks", "user_settings", "positions")
    )


def funds_limited_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buys that remain when each account's funds are treated as a daily budget."""
    buys = daily_budget_buys(*read_tables(spark, data_dir, "ticks", "user_settings"))
    cost = (col("quantity") * col("price")).alias("cost")
    return buys.select(
        "uid", "day", "seq", "symbol", "price", "quantity", cost, "cash_after"
    )


def closed_loop_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trades per account and symbol, debiting cash on buys and crediting it at the market price on sells."""
    trades = closed_loop_trades(*read_tables(spark, data_dir, "ticks", "user_settings"))
    return trades.select(
        "uid", "seq", "symbol", "price", side().alias("side"), "quantity", "cash_after"
    )
