"""Running balances of booked trades, per account and symbol."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    log2,
    rint,
    when,
)

from tapewise.functions.numeric import is_finite, is_integer, or_zero
from tapewise.operators.joins import broadcast_if_small
from tapewise.operators.ordering import KeyedOrder
from tapewise.sources.scratch import materialize

HOLDING_KEY = ["uid", "symbol"]

# Quantities are summed as 38-digit decimals, which fit any number of trades below LARGE_QUANTITY_THRESHOLD and
# larger trades up to a total of 2**MAX_TOTAL_BITS. Holdings above that total are scaled down by a power of two.
LARGE_QUANTITY_THRESHOLD = 2.0**80
MAX_TOTAL_BITS = 124


def is_side(side: str) -> Column:
    return col("side") == side


def has_valid_side() -> Column:
    """Check that the side is exactly ``buy`` or ``sell``."""
    return col("side").isin("buy", "sell")


def affects_holding() -> Column:
    """Check that the trade has an account, a symbol, a valid side and an integer quantity."""
    return (
        col("uid").isNotNull()
        & col("symbol").isNotNull()
        & has_valid_side()
        & is_integer("quantity")
    )


def side_total(side: str, column: str = "quantity") -> Column:
    """Return an aggregate that sums ``column`` over one side's trades, or 0 if there are none."""
    return or_zero(F.sum(when(is_side(side), col(column))))


def running_balances(trades: DataFrame) -> tuple[DataFrame, KeyedOrder]:
    """Return the running balances, one row per holding and seq, along with their ordering.

    Each row has that seq's ``bought``, ``lot_cost``, ``sold`` and ``sell_rows``, plus the inclusive
    cumulative sums ``bought_to`` and ``sold_to``. Quantities are exact counts in units of the holding's
    scale factor ``bundle``, which is 1 unless that holding's total traded quantity exceeds 2e37.
    """
    valid_trades = trades.filter(affects_holding() & (col("quantity") > 0))
    deltas = (
        _scale_quantities(valid_trades)
        .groupBy(*HOLDING_KEY, "bundle", "seq")
        .agg(
            side_total("buy").alias("bought"),
            side_total("buy", "cost").alias("lot_cost"),
            side_total("sell").alias("sold"),
            count_if(is_side("sell")).alias("sell_rows"),
        )
    )
    order = KeyedOrder.measure(valid_trades, HOLDING_KEY, "seq")
    return (
        order.with_running(
            deltas, bought_to=("sum", "bought"), sold_to=("sum", "sold")
        ),
        order,
    )


def fifo_matches(trades: DataFrame) -> DataFrame:
    """Match sells to earlier lots in FIFO order, returning each match's ``quantity`` and ``purchase_cost``.

    A holding's units are numbered in purchase order, so lots and sells are intervals on the same axis.
    Each match is the segment between consecutive interval ends, which avoids a pairwise join.
    """
    balances, order = running_balances(trades.filter(is_finite("cost")))
    # The uncovered sell quantity is the running maximum of cumulative sells minus earlier buys.
    shortfall = greatest(col("sold_to") - (col("bought_to") - col("bought")), lit(0))
    endpoints = materialize(
        _interval_ends(order.with_running(balances, uncovered=("max", shortfall)))
    )

    reverse_order = order.along(endpoints, "end").reversed()
    backfilled = reverse_order.with_running(
        endpoints,
        **{
            name: ("last", name)
            for name in ("sell_seq", "buy_seq", "bought", "lot_cost")
        },
    )
    segments = order.along(backfilled, "end", sample_from=endpoints).with_neighbours(
        backfilled,
        lambda window: {"quantity": col("end") - lag("end", default=0).over(window)},
        behind=1,
    )
    quantity = col("quantity").cast("double")
    return segments.filter(col("sell_seq").isNotNull()).select(
        *HOLDING_KEY,
        "sell_seq",
        "buy_seq",
        (quantity * col("bundle")).alias("quantity"),
        (col("lot_cost") * (quantity / col("bought"))).alias("purchase_cost"),
    )


def _scale_quantities(trades: DataFrame) -> DataFrame:
    """Add the scale factor ``bundle`` and rescale ``quantity``. Parquet stats prune most of the large-trade scan."""
    bits = ceil(
        log2(F.sum(col("quantity") / LARGE_QUANTITY_THRESHOLD))
        + math.log2(LARGE_QUANTITY_THRESHOLD)
    )
    scale = F.pow(2.0, greatest(bits - MAX_TOTAL_BITS, lit(0))).alias("bundle")
    scales = materialize(
        trades.filter(col("quantity") >= LARGE_QUANTITY_THRESHOLD)
        .groupBy(*HOLDING_KEY)
        .agg(scale)
    )
    with_scale = trades.join(broadcast_if_small(scales), HOLDING_KEY, "left").fillna(
        {"bundle": 1.0}
    )
    # Casting a double to decimal keeps only 17 digits, so cast its exact high and low halves separately.
    scaled = rint(col("quantity") / col("bundle"))
    radix = 2 ** (MAX_TOTAL_BITS // 2)
    high, low = (
        part.cast("long").cast("decimal(19, 0)")
        for part in (scaled / radix, scaled % radix)
    )
    return with_scale.withColumn("quantity", high * radix + low)


def _interval_ends(balances: DataFrame) -> DataFrame:
    """Return one row per lot or sell endpoint. Of sells sharing an endpoint, only the first consumed any units."""
    is_lot = col("is_lot")
    end = when(is_lot, col("bought_to")).otherwise(col("sold_to") - col("uncovered"))
    return (
        balances.withColumn("is_lot", explode(lit([True, False])))
        .filter((when(is_lot, col("bought")).otherwise(col("sold")) > 0) & (end > 0))
        .groupBy(*HOLDING_KEY, "bundle", end.alias("end"))
        .agg(
            F.min(when(~is_lot, col("seq"))).alias("sell_seq"),
            F.min(when(is_lot, col("seq"))).alias("buy_seq"),
            F.min(when(is_lot, col("bought"))).alias("bought"),
            F.min(when(is_lot, col("lot_cost"))).alias("lot_cost"),
        )
    )
