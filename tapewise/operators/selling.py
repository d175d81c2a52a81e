"""The sell rule: a price drop sells every earlier position in the same symbol with ``sell > -diff``.

Positions are never closed, so a position is sold again on every matching tick. Joining on symbol
alone would compare every tick with every position in that symbol. Instead, the join key encodes both
the threshold condition and the ordering, so the cost scales with the number of sells. Queries that
only need a count or an existence check do not generate pairs at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, length, lit, struct

from tapewise.functions.numeric import or_zero
from tapewise.operators.joins import (
    skew_aware_join,
    fits_broadcast,
    skew_aware_join_large,
)
from tapewise.operators.ordering import KeyedOrder, union_with_flag
from tapewise.operators.repeats import replicate_rows
from tapewise.operators.signals import is_sell_side
from tapewise.operators.thresholds import NODE, with_tree_nodes
from tapewise.session import shuffle_partitions
from tapewise.sources.scratch import materialize


def can_sell() -> Column:
    """Return whether the position's sell threshold is positive, so that a price drop can trigger it."""
    return col("sell") > 0


def match_sells(
    signals: DataFrame, positions: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return one row per sell-side signal and position it sells. ``extra_keys`` are additional join keys."""
    drops = _select_drops(signals.filter(is_sell_side()), *extra_keys)
    lots = _positions_to_lots(positions.filter(can_sell()), *extra_keys)
    return _join_earlier_lots(drops, lots, *extra_keys)


def match_sells_legacy(signals: DataFrame, positions: DataFrame) -> DataFrame:
    """Match signals to positions using the legacy sell rules.

    Only negative prices trigger a sell, regardless of diff. One match per tick is excluded: the lowest
    by uid, seq, price and quantity. If that position has exact duplicates, only one is excluded.
    """
    drops = materialize(_select_drops(signals.filter(is_sell_side("price"))))
    lots = _positions_to_lots(positions)
    matches = materialize(
        _join_earlier_lots(drops, materialize(lots.groupBy(*lots.columns).count()))
    )
    lot_key = struct("uid", "position_seq", "purchase_price", "quantity", "sell")
    excluded = matches.groupBy("seq").agg(F.min(lot_key).alias("_lost"))
    remaining = matches.join(excluded, "seq").withColumn(
        "count", col("count") - (lot_key == col("_lost")).cast("int")
    )
    return replicate_rows(remaining.drop("_lost"), "count")


def sell_trades(sells: DataFrame, *extra_columns: str) -> DataFrame:
    """Build sell trades, using the symbol as ``name`` and the purchase price to compute ``cost``."""
    name = col("symbol").alias("name")
    cost = (col("purchase_price") * col("quantity")).alias("cost")
    return sells.select(
        "seq",
        "uid",
        name,
        cost,
        lit("sell").alias("side"),
        "symbol",
        "quantity",
        "ts",
        *extra_columns,
    )


def unmatched_sells(
    signals: DataFrame, thresholds: DataFrame, order: KeyedOrder
) -> DataFrame:
    """Return sell-side signals that match no position in ``thresholds`` (``symbol``, ``seq``, ``sell``).

    A signal has a match if and only if the maximum preceding threshold exceeds its drop. ``order`` must
    partition by symbol and sort by seq.
    """
    max_thresholds = (
        thresholds.filter(can_sell())
        .groupBy("symbol", "seq")
        .agg(F.max("sell").alias("sell"))
    )
    events = union_with_flag(
        signals.filter(is_sell_side()), max_thresholds, "is_position"
    )
    running_max = order.then_by("is_position").with_running(
        events, sell=("max", "sell")
    )
    return running_max.filter(
        ~col("is_position") & (or_zero("sell") <= -col("diff"))
    ).select(*signals.columns)


def _select_drops(signals: DataFrame, *extra_columns: str) -> DataFrame:
    return signals.select(
        "seq", "symbol", "ts", (-col("diff")).alias("drop"), *extra_columns
    )


def _positions_to_lots(positions: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert positions to lots for sell matching, defaulting a null uid, price or quantity to 0."""
    return positions.filter(col("name").isNotNull()).select(
        col("name").alias("symbol"),
        or_zero("uid").alias("uid"),
        col("seq").alias("position_seq"),
        or_zero("price").alias("purchase_price"),
        or_zero("quantity").alias("quantity"),
        "sell",
        *extra_columns,
    )


def _join_earlier_lots(
    drops: DataFrame, lots: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each price drop to the earlier lots whose sell threshold exceeds it.

    Each node's lots are bucketed by seq into bands of doubling size: row 1, rows 2-3, rows 4-7 and so on. A drop
    joins only the bands that start before it, so more than half of its candidate pairs are actual sells.
    """
    lots, drops = with_tree_nodes(lots, "sell", drops, "drop")
    join_keys = ["symbol", *extra_keys, NODE]
    can_broadcast = fits_broadcast(
        lots.withColumns({"_number": lit(0), "_band": lit(0)})
    )
    order = (
        KeyedOrder(tuple(join_keys), ("position_seq",))
        if can_broadcast
        else KeyedOrder.measure(lots, join_keys, "position_seq")
    )
    banded = order.with_running(lots, _number=("sum", lit(1))).withColumn(
        "_band", length(F.bin("_number"))
    )
    banded = banded if can_broadcast else materialize(banded)
    band_starts = banded.filter(bit_count("_number") == 1).select(
        *join_keys, "_band", col("position_seq").alias("_start")
    )
    if can_broadcast:
        matched_bands = drops.join(broadcast(band_starts), join_keys).filter(
            "_start < seq"
        )
        pairs = matched_bands.repartition(shuffle_partitions(drops.sparkSession)).join(
            broadcast(banded), [*join_keys, "_band"]
        )
    else:
        pairs = skew_aware_join_large(
            skew_aware_join(drops, band_starts, join_keys).filter("_start < seq"),
            banded,
            [*join_keys, "_band"],
        )
    return pairs.filter("position_seq < seq").drop(
        NODE, "drop", "_band", "_start", "_number"
    )
