"""Reports on account settings and the buys they would trigger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    row_number,
    trim,
    when,
)

from tapewise.functions.numeric import finite_or_null, is_finite, or_zero, sum_finite
from tapewise.operators.account_grid import can_buy
from tapewise.operators.buying import match_buys, match_buys_legacy
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.shared_cursor import legacy_signals
from tapewise.operators.signals import is_sell_side, is_warm, with_signals
from tapewise.operators.thresholds import RANK, Levels
from tapewise.sources.scratch import materialize

# A buy with a positive cost spends more than half of the funds, so the second one overspends.
BUYS_TO_OVERSPEND = 2


def settings_issues(accounts: DataFrame) -> DataFrame:
    """Return one row per account and settings issue that prevents trading or could cause unintended trades."""
    funds, buy, sell = (finite_or_null(name) for name in ("funds", "buy", "sell"))
    blank_name = col("name").isNull() | (trim("name") == "")
    checks = {
        "never_buys": col("buy").isNull(),
        "no_funds": col("funds").isNull() | (funds <= 0),
        "buys_on_any_rise": buy <= 0,
        "percent_like": (buy >= 1) | (sell >= 1),
        "never_sells": col("sell").isNull() | (sell <= 0),
        "not_finite": ~(is_finite("funds") & is_finite("buy") & is_finite("sell")),
        "blank_name": blank_name,
        "shared_name": col("count").isNotNull(),
    }
    duplicate_names = materialize(
        accounts.filter(~blank_name).groupBy("name").count().filter(col("count") > 1)
    )
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return accounts.join(duplicate_names, "name", "left").select(
        "uid", explode(issues).alias("issue")
    )


def threshold_sweep(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the signals that exceed each buy threshold in use.

    Each signal is counted once, at the highest threshold it exceeds. A running sum in descending
    threshold order then gives the totals.
    """
    thresholds = (
        accounts.filter(is_finite("buy")).groupBy(col("buy").alias("threshold")).count()
    )
    (levels,) = Levels.of(thresholds, "threshold")
    per_symbol = (
        levels.with_rank(
            with_signals(ticks).filter(~is_sell_side()), "diff", inclusive=False
        )
        .groupBy("symbol", RANK)
        .agg(count("*").alias("signals"), count_if(~is_warm()).alias("warmup_signals"))
        .transform(materialize)
    )
    max_ranks = per_symbol.groupBy("symbol").agg(
        F.max(RANK).alias(RANK), lit(1).alias("symbols")
    )
    count_cols = ["signals", "warmup_signals", "symbols"]
    per_rank = (
        per_symbol.unionByName(max_ranks, allowMissingColumns=True)
        .groupBy(RANK)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    per_threshold = materialize(
        levels.with_rank(thresholds, "threshold").join(per_rank, RANK, "left")
    )
    desc_order = KeyedOrder.measure(per_threshold, [], RANK).reversed()
    totals = desc_order.with_running(
        per_threshold, **{name: ("sum", or_zero(name)) for name in count_cols}
    )
    return totals.select("threshold", col("count").alias("accounts"), *count_cols)


def buy_totals_per_signal(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the buyer count, total quantity and total cost for each signal.

    Buys with a non-finite cost contribute only to the buyer count. Accounts with identical settings
    are matched as one group, and buys are pre-aggregated within each partition.
    """
    account_groups = (
        accounts.filter(can_buy())
        .groupBy("buy", "funds")
        .agg(count("*").alias("buyers"))
    )
    return (
        match_buys(with_signals(ticks), account_groups)
        .groupBy("seq", "symbol", "price")
        .agg(
            F.sum("buyers").alias("buyers"),
            sum_finite(col("quantity") * col("buyers"), where=is_finite("cost")).alias(
                "total_quantity"
            ),
            sum_finite(col("cost") * col("buyers")).alias("total_cost"),
        )
    )


def buy_exposure(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's total spend under the buy rule, and the first buy at which it exceeds its funds."""
    signals = with_signals(ticks).select(
        "seq", "symbol", "price", "diff", is_warm().alias("warm")
    )
    buys = match_buys(signals, accounts.select("uid", "buy", "funds"))
    buys = materialize(buys.select("uid", "funds", "seq", "symbol", "warm", "cost"))
    totals = buys.groupBy("uid").agg(
        count("*").alias("buys"),
        count_distinct("symbol").alias("symbols"),
        count_if(~col("warm")).alias("warmup_buys"),
        sum_finite("cost").alias("total_cost"),
    )
    return (
        accounts.select("uid")
        .join(totals, "uid", "left")
        .fillna(0)
        .join(_first_overspending_buy(buys), "uid", "left")
    )


def legacy_buy_gaps(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare each account's buys under the legacy signals and matcher with those expected from its settings.

    ``missed`` buys were expected but not made; ``unwanted`` buys were made but not expected.
    Cost totals exclude non-finite values.
    """
    settings = accounts.select("uid", "buy", "funds")
    join_keys = ["uid", "seq"]
    expected_buys = match_buys(with_signals(ticks), settings).select(
        *join_keys, col("cost").alias("due")
    )
    legacy_buys = match_buys_legacy(legacy_signals(ticks), settings).select(
        *join_keys, col("cost").alias("booked")
    )
    return (
        expected_buys.join(legacy_buys, join_keys, "full")
        .groupBy("uid")
        .agg(
            count("due").alias("due_buys"),
            count_if(col("booked").isNull()).alias("missed"),
            count_if(col("due").isNull()).alias("unwanted"),
            sum_finite("due").alias("due_cost"),
            sum_finite("booked").alias("booked_cost"),
        )
    )


def _first_overspending_buy(buys: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("uid").orderBy("seq")
    return (
        buys.filter(_can_overspend())
        .withColumn("number", row_number().over(account_window))
        .filter(col("number") <= BUYS_TO_OVERSPEND)
        .withColumn("spent", F.sum("cost").over(account_window))
        .filter(col("spent") > col("funds"))
        .groupBy("uid")
        .agg(F.min("seq").alias("overspent_seq"))
    )


def _can_overspend() -> Column:
    """Return whether a buy can contribute to overspending.

    Finite costs are never negative, and a cost of 0 only exceeds negative funds.
    """
    return is_finite("cost") & (col("cost") > least("funds", lit(0.0)))
