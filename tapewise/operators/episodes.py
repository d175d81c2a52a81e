"""Detect patterns in a symbol's strong signals: bursts, and rises quickly reversed by a drop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tapewise.functions.times import (
    MICROSECOND,
    interval,
    exceeds_duration,
    micros,
    truncate_to_period,
)
from tapewise.operators.exits import with_later_exits
from tapewise.operators.ordering import KeyedOrder, union_with_flag
from tapewise.operators.signals import arrival_order, is_sell_side
from tapewise.sources.scratch import materialize

BURST_GAP = timedelta(minutes=30)
REVERSAL_SPAN = timedelta(minutes=30)


def to_singleton_bursts(strong_signals: DataFrame) -> DataFrame:
    """Convert each strong signal to a one-row burst. ``last_at`` is the arrival time of a burst's last row by seq."""
    return strong_signals.select(
        "symbol",
        col("seq").alias("first_seq"),
        *(
            col("received_at").alias(name)
            for name in ("started_at", "ended_at", "last_at")
        ),
        (~is_sell_side()).cast("long").alias("rises"),
        is_sell_side().cast("long").alias("drops"),
        F.abs("diff").alias("peak"),
    )


def merge_bursts(bursts: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize bursts per symbol, merging consecutive bursts that are at most ``gap`` apart."""
    order = KeyedOrder.measure(bursts, ["symbol"], "first_seq")
    lagged = order.with_neighbours(
        bursts, lambda window: {"previous_at": lag("last_at").over(window)}, behind=1
    )
    is_start = col("previous_at").isNull() | exceeds_duration(
        "previous_at", "started_at", gap
    )
    return (
        order.with_running(lagged, burst=("max", when(is_start, col("first_seq"))))
        .groupBy("symbol", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            max_by("last_at", "first_seq").alias("last_at"),
            F.sum("rises").alias("rises"),
            F.sum("drops").alias("drops"),
            F.max("peak").alias("peak"),
        )
        .withColumnRenamed("burst", "first_seq")
    )


def with_reversing_drop(
    rises: DataFrame, drops: DataFrame, span: timedelta = REVERSAL_SPAN
) -> DataFrame:
    """Match each rise to the first later drop of the same symbol received within ``span`` after it.

    When arrival times increase with seq, only the next drop can match. A search is needed only for
    rises near out-of-order arrival times.
    """
    drop_fields = (col(name).alias(f"drop_{name}") for name in ("seq", "price", "diff"))
    drops = drops.select(
        "symbol",
        "seq",
        col("received_at").alias("drop_at"),
        struct(*drop_fields).alias("exit"),
    )
    events = union_with_flag(drops, rises, "is_rise")
    reverse_order = arrival_order(events).reversed()
    scanned = reverse_order.with_running(
        events,
        exit=("last", "exit"),
        next_at=("last", "drop_at"),
        earliest_at=("min", "drop_at"),
    )
    scanned = materialize(scanned.filter("is_rise"))

    deadline = col("received_at") + interval(span)
    next_in_span = col("next_at").between(col("received_at"), deadline)
    needs_search = coalesce(
        ~next_in_span & (col("earliest_at") <= deadline), lit(False)
    )
    resolved = scanned.filter(~needs_search).select(
        *rises.columns, when(next_in_span, col("exit")).alias("exit")
    )
    unresolved = scanned.filter(needs_search).select(*rises.columns)
    if not unresolved.isEmpty():
        resolved = resolved.unionByName(_search_drops(unresolved, drops, span))
    return resolved.select(*rises.columns, "exit.*")


def _search_drops(rises: DataFrame, drops: DataFrame, span: timedelta) -> DataFrame:
    """Find reversing drops with a threshold search in each of the two tumbling windows a rise's span overlaps."""

    def signed_offset(column: str) -> Column:
        return pmod(micros(column), lit(span // MICROSECOND)) * (2 * col("part") - 1)

    parts = explode(lit([0, 1]))
    period = truncate_to_period("received_at", span) + col("part") * interval(span)
    entries = rises.withColumn("part", parts).withColumns(
        {"period": period, "threshold": signed_offset("received_at") + 1}
    )
    ticks = drops.withColumn("part", parts).withColumns(
        {
            "period": truncate_to_period("drop_at", span),
            "move": signed_offset("drop_at"),
        }
    )
    matches = with_later_exits(entries, ticks, ["symbol", "period", "part"])
    return matches.groupBy(*rises.columns).agg(F.min("exit").alias("exit"))
