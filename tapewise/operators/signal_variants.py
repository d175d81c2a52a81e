"""Signal variants that handle out-of-order ticks, price spikes or stale prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, try_divide, when

from tapewise.functions.numeric import ieee_divide, is_finite, median_of_five
from tapewise.functions.times import exceeds_duration
from tapewise.functions.versions import get_latest_per_key
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.signals import (
    HISTORY_SIZE,
    PREVIOUS_PRICE_COLUMNS,
    arrival_order,
    is_warm,
    previous_prices,
    price_count,
    price_sum,
    with_previous_prices,
    with_signals,
)

SPIKE_TOLERANCE = 0.2
STALE_AFTER = timedelta(hours=24)


def event_time_signals(ticks: DataFrame) -> DataFrame:
    """Compute signals in event-time order on the latest version of each quote, with ``arrival_diff`` for comparison."""
    by_arrival = arrival_order(ticks)
    arrival_signals = with_signals(ticks, by_arrival).select(
        *ticks.columns, col("diff").alias("arrival_diff")
    )
    quotes = get_latest_per_key(arrival_signals, ["symbol", "ts"], ["seq"])
    return with_signals(quotes, by_arrival.along(quotes, "ts", sample_from=ticks))


def despiked_signals(ticks: DataFrame, tolerance: float = SPIKE_TOLERANCE) -> DataFrame:
    """Add a ``spike`` flag and a ``diff`` that is null for spikes and excludes them from the moving average.

    A price is a spike if it is non-finite or deviates from the median of the previous five finite
    prices by more than ``tolerance`` times that median.
    """
    preflagged = ticks.withColumn("spike", ~is_finite("price"))
    order = KeyedOrder.measure(preflagged, ["symbol", "spike"], "seq")
    median_price = median_of_five(*PREVIOUS_PRICE_COLUMNS)
    is_outlier = is_warm() & (
        F.abs(col("price") - median_price) > tolerance * F.abs(median_price)
    )
    with_history = with_previous_prices(preflagged, order)
    flagged = with_history.select(
        *ticks.columns, (col("spike") | is_outlier).alias("spike")
    )
    signals = with_signals(flagged, order)
    return signals.select(
        *flagged.columns, when(~col("spike"), col("diff")).alias("diff")
    )


def expiring_signals(
    ticks: DataFrame, order: KeyedOrder, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Compute signals, resetting a symbol's price history after a gap longer than ``stale_after``.

    Adds ``filled``, the number of prices in the history; ``expired``, whether this tick is the first
    after a gap; and ``diff``, which is null while the history is empty.
    """
    time_columns = [
        "received_at",
        *(f"_received_{price}" for price in PREVIOUS_PRICE_COLUMNS),
    ]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lagged_times = {
            name: lag("received_at", offset).over(window)
            for offset, name in enumerate(time_columns[1:], 1)
        }
        return previous_prices(window) | lagged_times

    gap_flags = [
        exceeds_duration(earlier, later, stale_after)
        for later, earlier in zip(time_columns, time_columns[1:])
    ]
    count_since_gap = coalesce(
        *(when(is_gap, offset) for offset, is_gap in enumerate(gap_flags)),
        price_count(),
    )
    unexpired_prices = [
        when(col("filled") > offset, col(price))
        for offset, price in enumerate(PREVIOUS_PRICE_COLUMNS)
    ]
    return (
        order.with_neighbours(ticks, build_lag_columns, behind=HISTORY_SIZE)
        .withColumns(
            {"filled": count_since_gap, "expired": coalesce(gap_flags[0], lit(False))}
        )
        .withColumn("mean", try_divide(price_sum(unexpired_prices), "filled"))
        .select(
            *ticks.columns,
            "filled",
            "expired",
            ieee_divide(col("price") - col("mean"), "mean").alias("diff"),
        )
    )
