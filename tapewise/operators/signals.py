"""Compute signals: each tick's relative change from the mean of its symbol's previous five prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lag, when

from tapewise.functions.evaluation import evaluate_once
from tapewise.functions.numeric import sum_in_order, ieee_divide, is_finite, or_zero
from tapewise.operators.ordering import KeyedOrder

HISTORY_SIZE = 5

# A signal is strong if the magnitude of its relative change exceeds this value.
STRONG_CHANGE_THRESHOLD = 0.03


def previous_columns(count: int) -> tuple[str, ...]:
    """Return the lagged price column names, most recent first."""
    return tuple(f"p{offset}" for offset in range(1, count + 1))


PREVIOUS_PRICE_COLUMNS = previous_columns(HISTORY_SIZE)


def arrival_order(ticks: DataFrame, sample_from: DataFrame | None = None) -> KeyedOrder:
    """Return an ordering partitioned by symbol and sorted by arrival sequence."""
    return KeyedOrder.measure(ticks, ["symbol"], "seq", sample_from)


def with_signals(ticks: DataFrame, order: KeyedOrder | None = None) -> DataFrame:
    """Add the previous prices, ``mean`` and ``diff``. A symbol's first tick has an infinite or NaN diff."""
    return with_change(with_previous_prices(ticks, order))


def with_previous_prices(
    ticks: DataFrame, order: KeyedOrder | None = None, count: int = HISTORY_SIZE
) -> DataFrame:
    """Add lagged prices ``p1`` (most recent) to ``p<count>``, null where the symbol's history is too short."""
    order = order or arrival_order(ticks)
    return order.with_neighbours(
        ticks, lambda window: previous_prices(window, count), behind=count
    )


def with_change(
    df: DataFrame, prices: Sequence[str] = PREVIOUS_PRICE_COLUMNS, name: str = "diff"
) -> DataFrame:
    """Add the ``mean`` of the given price columns and the price's relative change from it as column ``name``."""
    return df.withColumn("mean", moving_mean(prices)).withColumn(
        name, evaluate_once(relative_change("price", "mean"))
    )


def previous_prices(window: WindowSpec, count: int = HISTORY_SIZE) -> dict[str, Column]:
    return {
        name: lag("price", offset).over(window)
        for offset, name in enumerate(previous_columns(count), 1)
    }


def price_sum(prices: Sequence[Column | str] = PREVIOUS_PRICE_COLUMNS) -> Column:
    return sum_in_order(map(or_zero, prices))


def price_count(prices: Sequence[str] = PREVIOUS_PRICE_COLUMNS) -> Column:
    return sum_in_order(col(price).isNotNull().cast("int") for price in prices)


def moving_mean(prices: Sequence[Column | str] = PREVIOUS_PRICE_COLUMNS) -> Column:
    """Return the mean of ``prices``. Nulls count as 0, so the mean is biased low during a symbol's warm-up."""
    return price_sum(prices) / len(prices)


def relative_change(price: str, mean: str) -> Column:
    """Return ``(price - mean) / mean``. The signal is defined as 0 when this value equals the price itself."""
    change = ieee_divide(col(price) - col(mean), mean)
    return when((change == col(price)) & ~isnan(price), 0.0).otherwise(change)


def is_sell_side(column: str = "diff") -> Column:
    """Return whether ``column`` is negative. All other values, including NaN, are buy-side."""
    return col(column) < 0


def side(column: str = "diff") -> Column:
    return when(is_sell_side(column), "sell").otherwise("buy")


def is_warm(count: int = HISTORY_SIZE) -> Column:
    """Return whether the tick has a full history of ``count`` previous prices."""
    return col(previous_columns(count)[-1]).isNotNull()


def is_settled() -> Column:
    """Return whether ``diff`` is finite and free of warm-up bias."""
    return is_warm() & is_finite("diff")


def is_strong() -> Column:
    return is_settled() & (F.abs("diff") > STRONG_CHANGE_THRESHOLD)


def is_tradable(price: str = "price") -> Column:
    """Return whether the price is finite and positive."""
    return is_finite(price) & (col(price) > 0)
