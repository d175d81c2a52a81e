"""Walk-forward optimization: tune each account's thresholds on prior days and report their next-day earnings.

Each threshold pair is backtested as a day-trading strategy. On every settled price change above ``buy`` at
an affordable price, the account buys as many whole units as its funds allow. Each such purchase, and each of
its stored positions from that day, is closed at the symbol's first subsequent drop smaller than ``sell``, or
otherwise at the day's closing price. The account's configured thresholds are included as the baseline pair.

A day is a contiguous range of the feed that starts once five consecutive ticks have that date or a later one.
Ticks are assigned to days by arrival order, not event time, so late data cannot change an earlier selection.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from tapewise.functions.bands import Bands
from tapewise.functions.numeric import as_column, or_zero, sum_finite
from tapewise.functions.times import day_of
from tapewise.operators.account_grid import can_buy
from tapewise.operators.buying import match_buys
from tapewise.operators.calendar import Calendar
from tapewise.operators.exits import with_later_exits
from tapewise.operators.ordering import KeyedOrder, union_with_flag
from tapewise.operators.selling import can_sell
from tapewise.operators.signals import (
    is_sell_side,
    is_settled,
    is_tradable,
    with_signals,
)
from tapewise.session import shuffle_partitions
from tapewise.sources.scratch import materialize

BUY_CANDIDATES = (0.01, 0.02, 0.03, 0.05, 0.1)

# A sell threshold of 0 holds the position until the end of the day.
SELL_CANDIDATES = (0.0, 0.0001, 0.001, 0.01)

TICKS_TO_OPEN_A_DAY = 5

# Purchases that share this key are closed together.
EVENT_KEY = ["symbol", "day", "seq"]

ThresholdPairs = dict[str, tuple[float, int]]


def tune_thresholds(
    ticks: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    buy_thresholds: Sequence[float] = BUY_CANDIDATES,
    sell_thresholds: Sequence[float] = SELL_CANDIDATES,
) -> DataFrame:
    """Return the best prior ``buy`` and ``sell`` and their ``earnings``, per buy-eligible account and day after the first.

    ``own_buy``, ``own_sell`` and ``own_earnings`` report the same day under the account's configured thresholds.
    Ties on ``past_earnings`` go to the configured pair first, then to the pair with the higher thresholds.
    """
    calendar, day_boundaries = _compute_day_boundaries(ticks)
    traders = materialize(
        accounts.filter(can_buy() & is_tradable("funds")).drop("name")
    )
    holdings = day_boundaries.with_band(
        positions.dropna(subset="name").drop("sell").join(traders, "uid"), "day", "seq"
    )
    holdings = materialize(holdings.withColumnRenamed("name", "symbol"))
    quotes = day_boundaries.with_band(
        with_signals(ticks).filter(is_tradable()), "day", "seq"
    )
    quotes = quotes.select(
        *EVENT_KEY, "price", "diff", (is_settled() & ~is_sell_side()).alias("is_rise")
    )
    events = materialize(
        union_with_flag(quotes, holdings.select(*EVENT_KEY).distinct(), "is_position")
    )

    with_exits = materialize(_with_exit_prices(events, sell_thresholds))
    buy_signals = with_exits.filter("NOT is_position")
    stored_positions = holdings.join(
        with_exits.filter("is_position").drop("price"), EVENT_KEY
    )
    pairs = {
        f"pair{index}": pair
        for index, pair in enumerate(
            product(buy_thresholds, range(len(sell_thresholds)))
        )
    }
    position_gains = (
        _gain(f"exit{sell_index}").alias(name)
        for name, (_, sell_index) in pairs.items()
    )
    gains = (
        _compute_candidate_gains(buy_signals, traders, pairs)
        .unionByName(stored_positions.select("uid", "day", *position_gains))
        .unionByName(
            _compute_baseline_gains(buy_signals, stored_positions, traders, events),
            allowMissingColumns=True,
        )
    )
    daily_gains = gains.groupBy("uid", "day").agg(
        *(sum_finite(name).alias(name) for name in (*pairs, "own"))
    )
    account_days = traders.select(
        "*", posexplode(calendar.days()).alias("day", "date")
    ).join(daily_gains, ["uid", "day"], "left")
    return _select_best_prior_thresholds(
        account_days,
        {
            name: (buy, sell_thresholds[sell_index])
            for name, (buy, sell_index) in pairs.items()
        },
    )


def _compute_day_boundaries(ticks: DataFrame) -> tuple[Calendar, Bands]:
    """Return the feed's calendar and the starting ``seq`` of each day after the first."""

    def rolling_min_date(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - TICKS_TO_OPEN_A_DAY, 0)
        return {
            "agreed": when(
                count("*").over(trailing_window) == TICKS_TO_OPEN_A_DAY,
                F.min("date").over(trailing_window),
            )
        }

    dates = ticks.select("seq", unix_date(day_of("ts")).alias("date"))
    confirmed_dates = KeyedOrder.measure(dates, [], "seq").with_neighbours(
        dates, rolling_min_date, behind=TICKS_TO_OPEN_A_DAY - 1
    )
    start_seq_by_date = {}
    for date, seq in sorted(
        confirmed_dates.dropna().groupBy("agreed").min("seq").collect(),
        key=lambda row: row[1],
    ):
        if not start_seq_by_date or date > next(reversed(start_seq_by_date)):
            start_seq_by_date[date] = seq
    return Calendar(tuple(start_seq_by_date)), Bands.of(
        list(start_seq_by_date.values())[1:]
    )


def _with_exit_prices(events: DataFrame, sell_thresholds: Sequence[float]) -> DataFrame:
    """Return buy signals and position events with the day's ``close`` and an ``exit<n>`` price per sell threshold.

    These columns are null if the symbol has no later tick that day.
    """
    exit_aggs = {
        f"exit{index}": (
            "last",
            when(is_sell_side() & (col("diff") > -sell), col("price")),
        )
        for index, sell in enumerate(sell_thresholds)
    }
    last_tick_agg = ("max", when(~col("is_position"), struct("seq", "price")))
    descending_order = (
        KeyedOrder.measure(events, ["symbol", "day"], "seq")
        .then_by("is_position")
        .reversed()
    )
    return (
        descending_order.with_running(
            events, inclusive=False, last_tick=last_tick_agg, **exit_aggs
        )
        .filter(col("is_position") | col("is_rise"))
        .withColumn("close", col("last_tick.price"))
        .withColumns({name: coalesce(name, "close") for name in exit_aggs})
        .drop("last_tick", "is_rise")
    )


def _compute_candidate_gains(
    buy_signals: DataFrame, traders: DataFrame, pairs: ThresholdPairs
) -> DataFrame:
    """Compute each pair's gains on buy signals per account and day, pre-aggregating by price and deduplicating funds."""
    min_buy = min(buy for buy, _ in pairs.values())
    unit_gains = (
        sum_finite(col(f"exit{sell_index}") - col("price"), col("diff") > buy).alias(
            name
        )
        for name, (buy, sell_index) in pairs.items()
    )
    gains_by_price = (
        buy_signals.filter(col("diff") > min_buy)
        .groupBy("day", "price")
        .agg(F.max("diff").alias("diff"), *unit_gains)
    )
    distinct_funds = traders.select("funds", lit(min_buy).alias("buy")).distinct()
    gains = (sum_finite(col("quantity") * col(name)).alias(name) for name in pairs)
    buys = match_buys(
        gains_by_price.repartition(shuffle_partitions(buy_signals.sparkSession)),
        distinct_funds,
    )
    return (
        materialize(buys.groupBy("funds", "day").agg(*gains))
        .join(traders, "funds")
        .select("uid", "day", *pairs)
    )


def _compute_baseline_gains(
    buy_signals: DataFrame,
    stored_positions: DataFrame,
    traders: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Compute the gain (``own``) of each purchase and stored position under its account's configured thresholds."""
    lot_cols = [
        *EVENT_KEY,
        "uid",
        "price",
        "quantity",
        "close",
        when(can_sell(), col("sell")).alias("threshold"),
    ]
    lots = materialize(
        match_buys(buy_signals, traders)
        .select(*lot_cols)
        .union(stored_positions.select(*lot_cols))
    )
    sell_signals = events.filter(is_sell_side()).selectExpr(
        *EVENT_KEY, "-diff AS move", "struct(seq, price) AS exit"
    )
    lots_with_exits = with_later_exits(lots, sell_signals, ["symbol", "day"])
    return lots_with_exits.select(
        "uid", "day", _gain(coalesce("exit.price", "close")).alias("own")
    )


def _gain(exit_price: Column | str) -> Column:
    return (as_column(exit_price) - col("price")) * col("quantity")


def _select_best_prior_thresholds(
    account_days: DataFrame, thresholds: dict[str, tuple[float, float]]
) -> DataFrame:
    """Select the pair with the highest cumulative earnings over prior days, per account and day.

    ``account_days`` must have an earnings column for each pair in ``thresholds``, plus ``own`` for the baseline.
    """
    prior_days_window = (
        Window.partitionBy("uid")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = [
        struct(
            or_zero(F.sum(name).over(prior_days_window)).alias("past_earnings"),
            lit(name == "own").alias("is_own"),
            lit(buy).alias("buy"),
            lit(sell).alias("sell"),
            or_zero(name).alias("earnings"),
        )
        for name, (buy, sell) in {
            **thresholds,
            "own": (col("buy"), col("sell")),
        }.items()
    ]
    selected = account_days.withColumn("best", array_max(array(*candidates))).filter(
        "day > 0"
    )
    return selected.selectExpr(
        "uid",
        "date AS day",
        "best.buy",
        "best.sell",
        "bigint(day) AS past_days",
        "best.past_earnings",
        "best.earnings",
        "buy AS own_buy",
        "sell AS own_sell",
        "coalesce(own, 0) AS own_earnings",
    )
