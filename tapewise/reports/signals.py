"""Signal analysis reports over the tick archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnan,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from tapewise.functions.bands import Bands
from tapewise.functions.numeric import finite_or_null, is_finite
from tapewise.functions.times import day_of
from tapewise.operators.medians import exact_medians
from tapewise.operators.shared_cursor import legacy_signals
from tapewise.operators.signals import (
    HISTORY_SIZE,
    STRONG_CHANGE_THRESHOLD,
    arrival_order,
    is_sell_side,
    is_settled,
    is_tradable,
    is_warm,
    moving_mean,
    previous_columns,
    previous_prices,
    relative_change,
    side,
    with_change,
    with_previous_prices,
    with_signals,
)
from tapewise.sources.scratch import materialize

WINDOW_SIZES = (3, 5, 10, 20)
HORIZONS = (1, 5, 20)
CHANGE_BANDS = (-0.03, -0.005, 0.0, 0.005, 0.03)

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
PERCENTILE_ACCURACY = 2000


def side_counts(ticks: DataFrame) -> DataFrame:
    """Count signals per symbol and day by side, comparing the sign of the change with the legacy price-sign rule."""
    is_sell = is_sell_side()
    is_legacy_sell = is_sell_side("price")
    return (
        with_signals(ticks)
        .groupBy("symbol", day_of("ts").alias("day"))
        .agg(
            count_if(~is_sell).alias("buy_signals"),
            count_if(is_sell).alias("sell_signals"),
            count_if(is_legacy_sell).alias("coded_sell_signals"),
            count_if(is_sell != is_legacy_sell).alias("disagreements"),
            count_if(~is_finite("diff")).alias("non_finite"),
        )
    )


def cursor_drift(ticks: DataFrame) -> DataFrame:
    """Count, per symbol, how often the legacy shared-cursor signal would have led to a different decision."""
    legacy = legacy_signals(ticks.select("seq", "symbol", "price")).withColumnRenamed(
        "diff", "legacy_diff"
    )
    combined_signals = with_signals(legacy, arrival_order(legacy, sample_from=ticks))
    is_rise, is_legacy_rise = (
        ~isnan(diff) & (col(diff) > STRONG_CHANGE_THRESHOLD)
        for diff in ("diff", "legacy_diff")
    )
    return combined_signals.groupBy("symbol").agg(
        count("*").alias("tick_count"),
        count_if(is_sell_side() != is_sell_side("legacy_diff")).alias("side_flips"),
        count_if(is_legacy_rise & ~is_rise).alias("false_rises"),
        count_if(is_rise & ~is_legacy_rise).alias("missed_rises"),
    )


def window_sweep(ticks: DataFrame, sizes: Sequence[int] = WINDOW_SIZES) -> DataFrame:
    """Count strong signals per symbol and moving-average window size, computing all sizes in a single pass."""

    def build_mean_struct(size: int) -> Column:
        mean = when(is_warm(size), moving_mean(previous_columns(size)))
        return struct(lit(size).alias("n_prices"), mean.alias("mean"))

    diff = col("diff")
    return (
        with_previous_prices(ticks, count=max(sizes))
        .select("symbol", "price", inline(array(*map(build_mean_struct, sizes))))
        .withColumn("diff", relative_change("price", "mean"))
        .withColumn("diff", finite_or_null(diff))
        .groupBy("symbol", "n_prices")
        .agg(
            count(diff).alias("usable"),
            count_if(diff > STRONG_CHANGE_THRESHOLD).alias("rises"),
            count_if(diff < -STRONG_CHANGE_THRESHOLD).alias("drops"),
            avg(F.abs(diff)).alias("mean_abs_diff"),
        )
    )


def forward_returns(ticks: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Summarize forward returns by horizon (in ticks) and price change band."""

    def lag_and_lead_prices(window: WindowSpec) -> dict[str, Column]:
        return previous_prices(window) | {
            f"later{offset}": lead("price", offset).over(window) for offset in horizons
        }

    def forward_return(offset: int) -> Column:
        return when(
            is_tradable(f"later{offset}"), col(f"later{offset}") / col("price") - 1
        ).alias(str(offset))

    windowed_ticks = arrival_order(ticks).with_neighbours(
        ticks, lag_and_lead_prices, HISTORY_SIZE, max(horizons)
    )
    usable = with_change(windowed_ticks).filter(is_settled() & is_tradable())
    per_tick = (
        Bands.of(CHANGE_BANDS)
        .with_band(usable, "band", "diff")
        .select("band", *map(forward_return, horizons))
    )
    stack_args = ", ".join(f"{offset}, `{offset}`" for offset in horizons)
    returns = materialize(per_tick).selectExpr(
        "band", f"stack({len(horizons)}, {stack_args}) AS (horizon, gain)"
    )

    group_keys = ["horizon", "band"]
    returns = returns.filter(col("gain").isNotNull())
    totals = returns.groupBy(*group_keys).agg(
        count("*").alias("cases"),
        count_if(col("gain") > 0).alias("gains"),
        avg("gain").alias("mean_return"),
    )
    return totals.join(
        exact_medians(returns, group_keys, "gain"), group_keys
    ).withColumnRenamed("median", "median_return")


def top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` symbols by largest rise and by largest drop. Ties go to the earlier tick."""
    sort_keys = (desc(F.abs("diff")), "seq")
    symbol_window = Window.partitionBy("symbol", "day", "direction").orderBy(*sort_keys)
    day_window = Window.partitionBy("day", "direction").orderBy(*sort_keys)
    return (
        with_signals(ticks)
        .filter(is_settled() & (col("diff") != 0))
        .withColumns(
            {
                "day": day_of("ts"),
                "direction": when(is_sell_side(), "down").otherwise("up"),
            }
        )
        .withColumn("place", row_number().over(symbol_window))
        .filter(col("place") == 1)
        .withColumn("place", row_number().over(day_window))
        .filter(col("place") <= top_n)
        .select("day", "direction", "place", "symbol", "seq", "price", "diff")
    )


def side_runs(ticks: DataFrame) -> DataFrame:
    """Return each symbol's runs of consecutive signals on the same side."""
    order = arrival_order(ticks)
    # One extra lagged price lets us compute the previous tick's side in the same pass.
    prev_price_col, *older_price_cols = previous_columns(HISTORY_SIZE + 1)
    changes = (
        with_change(with_previous_prices(ticks, order, HISTORY_SIZE + 1))
        .withColumn("mean", moving_mean(older_price_cols))
        .withColumn("previous_diff", relative_change(prev_price_col, "mean"))
    )
    starts_run = col(prev_price_col).isNull() | (
        is_sell_side() != is_sell_side("previous_diff")
    )
    flagged = changes.select(
        "symbol", "seq", "price", side().alias("side"), starts_run.alias("starts_run")
    )
    return (
        order.with_running(
            flagged, first_seq=("max", when(col("starts_run"), col("seq")))
        )
        .groupBy("symbol", "side", "first_seq")
        .agg(
            F.max("seq").alias("last_seq"),
            count("*").alias("tick_count"),
            min_by("price", "seq").alias("first_price"),
            max_by("price", "seq").alias("last_price"),
        )
    )


def change_percentiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each symbol's settled changes, using sketches merged across tasks."""
    percentiles = percentile_approx(
        "diff", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_signals(ticks)
        .filter(is_settled())
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
