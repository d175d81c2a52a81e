"""One-hour value at risk per account, using historical simulation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from tapewise.functions.numeric import is_finite
from tapewise.functions.times import HOUR, truncate_to_period
from tapewise.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_aware_join_large,
)
from tapewise.operators.signals import is_tradable
from tapewise.sources.scratch import materialize

SCENARIOS_PER_TAIL_LOSS = 20


def value_at_risk(ticks: DataFrame, positions: DataFrame) -> DataFrame:
    """Value each account's positions at their last closes and simulate its losses from historical hourly returns.

    Every hour with ticks, except the first, is a scenario. ``value_at_risk`` is the minimum of the worst
    5% of losses and ``expected_shortfall`` is their mean. Gains are negative losses.
    Holdings are joined only to the hours in which their symbol's price changed; other hours have zero loss.
    """
    hourly_groups = ticks.filter(is_tradable()).groupBy(
        "symbol", truncate_to_period("ts", HOUR).alias("hour")
    )
    window = Window.partitionBy("symbol").orderBy("hour")
    closes = materialize(
        hourly_groups.agg(
            max_by("price", struct("ts", "seq")).alias("close")
        ).withColumns(
            {
                "move": col("close") / lag("close").over(window) - 1,
                "next_hour": lead("hour").over(window),
            }
        )
    )
    num_scenarios = max(closes.select("hour").distinct().count() - 1, 0)
    holdings = materialize(
        _holdings(
            positions, closes.filter("next_hour IS NULL").select("symbol", "close")
        )
    )

    tail_size = math.ceil(num_scenarios / SCENARIOS_PER_TAIL_LOSS)
    losses = coalesce("losses", array())
    zero_losses = array_repeat(
        lit(0.0), least(num_scenarios - size(losses), lit(tail_size))
    )
    return (
        holdings.groupBy("uid")
        .agg(
            F.sum("positions").alias("position_count"),
            F.sum("worth").alias("market_value"),
        )
        .filter(lit(num_scenarios > 0))
        .join(
            _scenario_losses(
                holdings, closes.filter("move <> 0").select("symbol", "hour", "move")
            ),
            "uid",
            "left",
        )
        .withColumn(
            "worst",
            F.slice(sort_array(concat(losses, zero_losses), asc=False), 1, tail_size),
        )
        .withColumn("worst_loss", array_max("worst"))
        .withColumn("value_at_risk", array_min("worst"))
        .withColumn(
            "expected_shortfall",
            expr("aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst)"),
        )
        .drop("losses", "worst")
    )


def _holdings(positions: DataFrame, last_closes: DataFrame) -> DataFrame:
    return (
        positions.filter(col("uid").isNotNull() & is_finite("quantity"))
        .groupBy("uid", col("name").alias("symbol"))
        .agg(count("*").alias("positions"), F.sum("quantity").alias("units"))
        .join(broadcast_if_small(last_closes), "symbol")
        .selectExpr("uid", "symbol", "positions", "units * close AS worth")
    )


def _scenario_losses(holdings: DataFrame, hourly_returns: DataFrame) -> DataFrame:
    """Return each account's ``losses`` array, with one entry per hour in which any of its symbols changed price.

    An account has at most as many joined rows as there are hourly returns. If the returns are small enough
    to broadcast, it is therefore safe to repartition by account first, which avoids shuffling the join output.
    """
    if fits_broadcast(hourly_returns):
        joined = holdings.repartition("uid").join(broadcast(hourly_returns), "symbol")
    else:
        joined = skew_aware_join_large(holdings, hourly_returns, ["symbol"])
    hourly_losses = joined.groupBy("uid", "hour").agg(
        (0 - F.sum(col("worth") * col("move"))).alias("loss")
    )
    return hourly_losses.groupBy("uid").agg(collect_list("loss").alias("losses"))
