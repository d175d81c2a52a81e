"""Exit and valuation reports for stored positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tapewise.functions.numeric import is_finite, or_zero
from tapewise.functions.times import day_of
from tapewise.operators.account_grid import can_buy
from tapewise.operators.buying import aggregate_buyers
from tapewise.operators.calendar import Calendar
from tapewise.operators.exits import with_later_exits
from tapewise.operators.ordering import KeyedOrder, union_with_flag
from tapewise.operators.selling import can_sell, unmatched_sells
from tapewise.operators.signals import arrival_order, is_sell_side, with_signals
from tapewise.operators.thresholds import NODE, Levels, with_tree_nodes
from tapewise.schemas import SIGNALS_SCHEMA
from tapewise.sources.scratch import materialize


def first_exits(ticks: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each position with its first exit tick and the total number of times the sell rule sells it."""
    exits = _with_exits(ticks, positions, threshold=col("sell"), move=-col("diff"))
    gain = (col("exit_price") - col("price")) * col("quantity")
    return (
        exits.withColumnRenamed("exits", "times_sold")
        .withColumn("gain", gain)
        .drop("sell")
    )


def stop_losses(ticks: DataFrame, positions: DataFrame) -> DataFrame:
    """Simulate a stop-loss for each position with a threshold, closing it once on the first finite drop exceeding it."""
    eligible = positions.filter(can_sell() & is_finite("sell"))
    exits = _with_exits(
        ticks,
        eligible,
        threshold=-col("sell"),
        move=when(is_finite("diff"), col("diff")),
    )
    return exits.withColumn("proceeds", col("exit_price") * col("quantity")).drop(
        "exits"
    )


def unmatched_sell_signals(
    ticks: DataFrame, accounts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the sell-side signals that match neither a stored position nor one opened by an earlier buy."""
    signals, stored, order = _signals_and_thresholds(ticks, positions)
    opened = aggregate_buyers(
        signals, accounts.filter(can_sell()), F.max("sell").alias("sell")
    )
    return unmatched_sells(
        signals, opened.select(*stored.columns).union(stored), order
    ).select(*SIGNALS_SCHEMA.names)


def estimate_replay_volume(
    ticks: DataFrame, accounts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Estimate how many buys, sells of stored positions and sells of newly opened positions a replay would write.

    Individual trades are never generated: buys are summed over blocks of accounts for each rise, and sells
    come from a running count of the positions that each drop would match.
    """
    signals, stored, order = _signals_and_thresholds(ticks.drop("ts"), positions)
    settings = accounts.filter(can_buy()).withColumn(
        "sell", when(can_sell(), col("sell"))
    )
    opened = aggregate_buyers(
        signals, settings, count("*").alias("opened"), "sell"
    ).select(*stored.columns, "opened")
    sellable = opened.filter(can_sell()).unionByName(
        stored.withColumn("stored", lit(1)), allowMissingColumns=True
    )

    drops = signals.filter(is_sell_side()).select(
        "symbol", "seq", (-col("diff")).alias("drop")
    )
    (levels,) = Levels.of(settings.select("sell").union(stored.select("sell")), "sell")
    holdings, drops = with_tree_nodes(sellable, "sell", drops, "drop", levels=levels)
    holdings = holdings.groupBy("symbol", NODE, "seq").agg(
        *(F.sum(name).alias(name) for name in ("stored", "opened"))
    )
    running_counts = (
        order.within(NODE)
        .then_by("is_position")
        .with_running(
            union_with_flag(drops, holdings, "is_position"),
            sell_stored=("sum", "stored"),
            sell_opened=("sum", "opened"),
        )
    )
    trade_kinds = ["buy", "sell_stored", "sell_opened"]
    return (
        running_counts.filter(~col("is_position"))
        .unionByName(
            opened.select(col("opened").alias("buy")), allowMissingColumns=True
        )
        .agg(*(or_zero(F.sum(kind)).alias(kind) for kind in trade_kinds))
        .unpivot([], trade_kinds, "kind", "estimate")
    )


def portfolio_values(ticks: DataFrame, positions: DataFrame) -> DataFrame:
    """Value each account's positions on each day that has ticks, using the last finite prices as of that day.

    Each holding is joined once to an array of its symbol's daily prices, so the exploded daily rows are
    pre-aggregated within each partition instead of being shuffled.
    """
    close_price = max_by("price", when(is_finite("price"), struct("ts", "seq"))).alias(
        "price"
    )
    closes = materialize(
        ticks.groupBy("symbol", day_of("ts").alias("date")).agg(close_price)
    )
    calendar = Calendar.of(closes, col("date"))

    day_index = col("day")
    price = get("prices", day_index - col("first_priced"))
    return (
        _holdings_by_day(positions, calendar)
        .join(materialize(_prices_by_day(closes, calendar)), "symbol", "left")
        .withColumn("day", explode(sequence("since", col("until") - 1)))
        .groupBy("uid", day_index)
        .agg(
            F.sum("held").alias("position_count"),
            or_zero(F.sum(when(price.isNull(), col("held")))).alias("unpriced"),
            F.sum("paid").alias("cost_basis"),
            or_zero(F.sum(col("units") * price)).alias("market_value"),
        )
        .withColumn("day", get(calendar.days(), day_index))
    )


def _signals_and_thresholds(
    ticks: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame, KeyedOrder]:
    """Return materialized signals, the sellable positions (``symbol``, ``seq``, ``sell``) and an ordering for both.

    Positions are bought on ticks, so symbol skew is measured once on the ticks and reused for the positions.
    """
    order = arrival_order(ticks)
    stored = positions.filter(can_sell() & col("name").isNotNull()).selectExpr(
        "name AS symbol", "seq", "sell"
    )
    return (
        materialize(with_signals(ticks, order).select(*ticks.columns, "diff")),
        stored,
        order,
    )


def _with_exits(
    ticks: DataFrame, positions: DataFrame, threshold: Column, move: Column
) -> DataFrame:
    exit_tick = struct(
        *(col(name).alias(f"exit_{name}") for name in ("seq", "price", "ts"))
    )
    drops = with_signals(ticks).filter(is_sell_side())
    drops = drops.select("symbol", "seq", move.alias("move"), exit_tick.alias("exit"))
    holdings = positions.withColumnRenamed("name", "symbol").withColumn(
        "threshold", when(can_sell(), threshold)
    )
    return with_later_exits(holdings, drops, ["symbol"]).select(
        "uid",
        "symbol",
        col("seq").alias("position_seq"),
        "price",
        "quantity",
        "sell",
        "exits",
        "exit.*",
    )


def _prices_by_day(closes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return an array of forward-filled daily prices per symbol, starting on its first priced calendar day."""
    until = lead("since", default=len(calendar)).over(
        Window.partitionBy("symbol").orderBy("since")
    )
    price_interval = struct(
        "since", array_repeat("price", col("until") - col("since")).alias("prices")
    )
    return (
        calendar.with_first_day(
            closes.filter(col("price").isNotNull()), "since", "date"
        )
        .withColumn("until", until)
        .groupBy("symbol")
        .agg(
            F.min("since").alias("first_priced"),
            sort_array(collect_list(price_interval)).alias("stretches"),
        )
        .select("symbol", "first_priced", flatten("stretches.prices").alias("prices"))
    )


def _holdings_by_day(positions: DataFrame, calendar: Calendar) -> DataFrame:
    """Return cumulative holdings per account and symbol, valid for the calendar day range ``[since, until)``."""
    holding_window = Window.partitionBy("uid", "symbol").orderBy("since")
    amounts = {
        "held": lit(1),
        "units": col("quantity"),
        "paid": col("price") * col("quantity"),
    }
    return (
        calendar.with_first_day(
            positions.dropna(subset=["uid", "name", "ts"]), "since", "ts"
        )
        .filter(
            is_finite("price") & is_finite("quantity") & (col("since") < len(calendar))
        )
        .groupBy("uid", col("name").alias("symbol"), "since")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({name: F.sum(name).over(holding_window) for name in amounts})
        .withColumn("until", lead("since", default=len(calendar)).over(holding_window))
    )
