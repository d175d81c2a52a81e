"""The buy rule: a non-negative signal triggers a buy for every account with ``buy < diff`` and ``funds > price``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, lit

from tapewise.functions.numeric import ieee_divide, or_zero, round_down
from tapewise.operators.account_grid import AccountGrid, can_buy
from tapewise.operators.joins import (
    BYTES_PER_FIELD,
    fits_broadcast,
    skew_aware_join_large,
)
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.signals import is_sell_side
from tapewise.operators.thresholds import Levels, with_tree_nodes
from tapewise.sources.scratch import materialize


def match_buys(
    signals: DataFrame, accounts: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Return one row per buy-side signal and matching account, with ``quantity`` and ``cost``.

    Funds are never debited, so every signal is matched against an account's full funds. With ``as_of``,
    accounts are versioned, and each signal joins the versions valid at its timestamp in that column.
    """
    return _with_quantity_and_cost(
        AccountGrid(accounts, as_of).matches(signals.filter(~is_sell_side()))
    )


def aggregate_buyers(
    signals: DataFrame, accounts: DataFrame, agg_expr: Column, *group_cols: str
) -> DataFrame:
    """Return partial aggregates over each signal's buyers, grouped by the numeric account columns ``group_cols``.

    Accounts are pre-aggregated into tree nodes by threshold and funds. A logarithmic number of nodes per
    dimension covers a signal's buyers exactly, so signals are never joined to individual accounts.
    """
    buyers = accounts.filter(can_buy())
    buy_signals = signals.filter(~is_sell_side())
    levels = Levels.of(buyers, "buy", "funds", *group_cols)
    buyers, buy_signals = with_tree_nodes(
        buyers,
        "buy",
        buy_signals,
        "diff",
        above=True,
        node="_by_change",
        levels=levels[0],
    )
    buyers, buy_signals = with_tree_nodes(
        buyers, "funds", buy_signals, "price", node="_by_price", levels=levels[1]
    )
    join_keys = ["_by_change", "_by_price"]
    node_aggs = buyers.groupBy(*join_keys, *group_cols).agg(agg_expr)
    max_rows = math.prod(column_levels.count + 1 for column_levels in levels)
    if fits_broadcast(
        node_aggs, at_most=max_rows * len(node_aggs.columns) * BYTES_PER_FIELD
    ):
        return buy_signals.join(broadcast(node_aggs), join_keys).drop(*join_keys)
    return skew_aware_join_large(buy_signals, node_aggs, join_keys).drop(*join_keys)


def unmatched_buys(signals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the buy-side signals with no matching account."""
    grid = AccountGrid(accounts.select("buy", "funds"))
    if not grid.is_broadcast:
        grid = AccountGrid(_pareto_frontier(accounts))
    return grid.unmatched(signals.filter(~is_sell_side()))


def match_buys_legacy(signals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match buys using the legacy rules.

    The sign of the price determines the side, each tick's match with the smallest uid is dropped, and
    the cost is quantity times funds.
    """
    grid = AccountGrid(accounts)
    matched_signals = (
        grid.matches(signals.filter(~is_sell_side("price")))
        .groupBy("seq", "symbol", "ts")
        .agg(
            first("price").alias("price"),
            first("diff").alias("diff"),
            F.min("uid").alias("_lost_uid"),
        )
    )
    retained_matches = (
        grid.matches(matched_signals)
        .filter(col("uid") != col("_lost_uid"))
        .drop("_lost_uid")
    )
    return _with_quantity_and_cost(retained_matches).withColumn(
        "cost", col("quantity") * col("funds")
    )


def buy_trades(buys: DataFrame) -> DataFrame:
    return buys.select(
        "seq",
        "uid",
        "name",
        "cost",
        lit("buy").alias("side"),
        "symbol",
        "quantity",
        "ts",
    )


def opened_positions(buys: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the position opened by each buy. A missing sell threshold defaults to 0."""
    name = col("symbol").alias("name")
    sell = or_zero("sell").alias("sell")
    return buys.select(
        "uid", name, "price", "quantity", "ts", sell, "seq", *passthrough_cols
    )


def _pareto_frontier(accounts: DataFrame) -> DataFrame:
    """Return the (``buy``, ``funds``) pairs with more funds than any account with a lower threshold.

    A signal that matches any account also matches one of these pairs.
    """
    max_funds = materialize(
        accounts.filter(can_buy()).groupBy("buy").agg(F.max("funds").alias("funds"))
    )
    with_prior_max = KeyedOrder.measure(max_funds, [], "buy").with_running(
        max_funds, inclusive=False, rival=("max", "funds")
    )
    return materialize(
        with_prior_max.filter("rival IS NULL OR funds > rival").drop("rival")
    )


def _with_quantity_and_cost(matches: DataFrame) -> DataFrame:
    """Add ``quantity``, the whole units the funds can buy (infinite at a price of zero), and their ``cost``."""
    with_quantity = matches.withColumn(
        "quantity", round_down(ieee_divide("funds", "price"))
    )
    return with_quantity.withColumn("cost", col("quantity") * col("price"))
