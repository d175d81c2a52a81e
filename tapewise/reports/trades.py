"""Statements and audits of the booked trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, max_by, when

from tapewise.functions.numeric import finite_or_null, is_finite, sum_finite
from tapewise.functions.times import day_of
from tapewise.operators.holdings import (
    HOLDING_KEY,
    fifo_matches,
    has_valid_side,
    is_side,
    running_balances,
)
from tapewise.operators.ordering import union_with_flag
from tapewise.operators.signals import arrival_order
from tapewise.sources.scratch import materialize

# A booked cost within half a cent of the market cost is considered correct.
COST_TOLERANCE = 0.005


def unreconciled_buys(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the purchases whose buy trade and position counts differ. Key comparison is null-safe."""
    purchase_keys = ["uid", "symbol", "seq", "quantity"]
    trade_rows = trades.filter(is_side("buy")).select(
        *purchase_keys, lit(True).alias("is_trade")
    )
    position_rows = positions.withColumnRenamed("name", "symbol").select(
        *purchase_keys, lit(False).alias("is_trade")
    )
    issue = (
        when(col("position_rows") == 0, "missing_position")
        .when(col("trade_rows") == 0, "missing_trade")
        .otherwise("count_mismatch")
    )
    return (
        trade_rows.unionByName(position_rows)
        .groupBy(*purchase_keys)
        .agg(
            count_if("is_trade").alias("trade_rows"),
            count_if(~col("is_trade")).alias("position_rows"),
        )
        .filter(col("trade_rows") != col("position_rows"))
        .withColumn("issue", issue)
    )


def cost_audit(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each trade's booked cost with its cost at the symbol's last finite price as of the trade's ``seq``."""
    cost_diff = finite_or_null("cost") - finite_or_null("market_cost")
    verdict = (
        when(cost_diff.isNull(), "unknown")
        .when(cost_diff > COST_TOLERANCE, "over")
        .when(cost_diff < -COST_TOLERANCE, "under")
        .otherwise("ok")
    )
    return (
        trades.join(
            materialize(_asof_join_ticks(trades, ticks)), ["symbol", "seq"], "left"
        )
        .select(
            "seq",
            "uid",
            "symbol",
            "side",
            "quantity",
            "cost",
            "tick_seq",
            "market_price",
        )
        .withColumn("market_cost", col("quantity") * col("market_price"))
        .withColumn("verdict", verdict)
    )


def daily_statements(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return daily and running trade totals per account, with the account name from its settings."""
    daily_groups = (
        trades.dropna(subset=["uid", "ts"])
        .filter(has_valid_side())
        .groupBy("uid", day_of("ts").alias("day"))
    )
    account_window = Window.partitionBy("uid").orderBy("day")
    totals = _side_totals("paid", "received")
    return (
        daily_groups.agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(account_window)
                for name in ("paid", "received")
            }
        )
        .join(accounts.select("uid", "name", lit(True).alias("known")), "uid", "left")
        .fillna({"known": False})
        .select(
            "uid", "day", "name", "known", *totals, "paid_to_date", "received_to_date"
        )
    )


def volume_summary(trades: DataFrame) -> DataFrame:
    """Summarize trading volume and distinct traders per day and symbol, per day, per symbol and overall."""
    totals = _side_totals("buy_cost", "sell_cost")
    sum_exprs = [F.sum(name).alias(name) for name in totals]
    grain = concat_ws(
        "_", *(when(col(name).isNotNull(), name) for name in ("day", "symbol"))
    )
    return (
        trades.dropna(subset=["symbol", "ts"])
        .filter(has_valid_side())
        .withColumn("day", day_of("ts"))
        .groupingSets(
            [("uid", "day", "symbol"), ("uid", "day"), ("uid", "symbol"), ("uid",)],
            "uid",
            "day",
            "symbol",
        )
        .agg(*(total.alias(name) for name, total in totals.items()))
        .groupBy("day", "symbol")
        .agg(*sum_exprs, count("uid").alias("traders"))
        .select(when(grain == "", "total").otherwise(grain).alias("grain"), "*")
    )


def short_holdings(trades: DataFrame) -> DataFrame:
    """Return the holdings whose running balance of units ever fell below zero."""
    balances, _ = running_balances(trades)
    balance = (col("bought_to") - col("sold_to")).cast("double") * col("bundle")
    return (
        balances.groupBy(*HOLDING_KEY)
        .agg(
            F.min(when(balance < 0, col("seq"))).alias("first_short_seq"),
            F.min(balance).alias("lowest_balance"),
            max_by(balance, "seq").alias("final_balance"),
            F.sum(when(balance < 0, col("sell_rows"))).alias("short_sells"),
        )
        .filter(col("lowest_balance") < 0)
    )


def realized_lots(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Match sold units to purchases in FIFO order and compute their ``proceeds`` at the sell tick's price."""
    matches = fifo_matches(trades)
    prices = ticks.select("symbol", col("seq").alias("sell_seq"), "price")
    proceeds = (col("quantity") * col("price")).alias("proceeds")
    return matches.join(prices, ["sell_seq", "symbol"], "left").select(
        *matches.columns, proceeds
    )


def _side_totals(buy_cost_col: str, sell_cost_col: str) -> dict[str, Column]:
    return {
        "buys": count_if(is_side("buy")),
        "sells": count_if(is_side("sell")),
        buy_cost_col: sum_finite("cost", is_side("buy")),
        sell_cost_col: sum_finite("cost", is_side("sell")),
    }


def _asof_join_ticks(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each traded ``(symbol, seq)`` to the last finite price at or before it, by union and forward fill."""
    trade_keys = trades.select("symbol", "seq").dropna()
    quotes = ticks.filter(is_finite("price")).select(
        "symbol", "seq", "price", col("seq").alias("tick_seq")
    )
    events = union_with_flag(quotes, trade_keys.distinct(), "is_trade")
    order = arrival_order(
        events, sample_from=ticks.select("symbol", "seq").union(trade_keys)
    ).then_by("is_trade")
    priced_events = order.with_running(
        events, tick_seq=("max", "tick_seq"), market_price=("last", "price")
    )
    return priced_events.filter("is_trade").select(
        "symbol", "seq", "tick_seq", "market_price"
    )
