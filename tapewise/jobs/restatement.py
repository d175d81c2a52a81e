"""Restate historical trades when later quotes correct archived prices.

A price correction changes the signals for its tick and the next five. The resulting buys can in turn
change much later sells. Trades that depend on none of those signals are identical in the original
and corrected replays, so they are not computed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lag, lit, max_by, when

from tapewise.functions.numeric import select_report_columns
from tapewise.jobs.ingest import quarantine_table
from tapewise.operators.buying import match_buys, opened_positions
from tapewise.operators.joins import broadcast_if_small, approx_key_filter
from tapewise.operators.parsing import (
    select_malformed_lines,
    parse_and_materialize,
    select_valid_ticks,
)
from tapewise.operators.selling import can_sell, match_sells
from tapewise.operators.signals import (
    HISTORY_SIZE,
    PREVIOUS_PRICE_COLUMNS,
    arrival_order,
    previous_prices,
    with_change,
)
from tapewise.schemas import LONG, NUMBER, TEXT, TICKS_SCHEMA, struct
from tapewise.sources.outputs import AppendTable
from tapewise.sources.scratch import materialize, scratch_scope

ADJUSTMENTS_SCHEMA = struct(
    seq=LONG,
    symbol=TEXT,
    side=TEXT,
    uid=LONG,
    quantity=NUMBER,
    purchase_price=NUMBER,
    delta=LONG,
)
TRADE_COLUMNS = ADJUSTMENTS_SCHEMA.names[:-1]
QUOTE_KEY = ["symbol", "ts"]

CANCELLED, BOOKED = -1, 1


class Restatement:
    """Maintains the ``adjustments``, ``corrections`` and ``quarantine`` tables for one tick archive.

    An adjustment's ``delta`` is the change in a trade's count: negative for cancellations and
    positive for bookings. Non-finite numbers are stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ticks: DataFrame,
        accounts: DataFrame,
        positions: DataFrame,
    ):
        self.ticks = ticks
        self.accounts = accounts
        self.positions = positions
        self.adjustments = AppendTable(
            spark, f"{output}/adjustments", ADJUSTMENTS_SCHEMA
        )
        self.corrections = AppendTable(spark, f"{output}/corrections", TICKS_SCHEMA)
        self.quarantine = quarantine_table(spark, output)

    @scratch_scope()
    def apply(self, lines: DataFrame) -> None:
        """Append the incremental adjustments caused by these lines. Previously applied lines add no adjustments."""
        parsed = parse_and_materialize(lines)
        self.quarantine.append_missing(select_malformed_lines(parsed))
        self.corrections.append_missing(
            select_valid_ticks(parsed).join(
                self.ticks.select(*QUOTE_KEY).distinct(), QUOTE_KEY
            )
        )

        pending = compute_trade_adjustments(
            self.ticks, self.corrections.read(), self.accounts, self.positions
        )
        if loads := self.adjustments.loads():
            pending = materialize(
                _net_adjustments(
                    pending.union(
                        self.adjustments.read().withColumn("delta", -col("delta"))
                    )
                )
            )
        if not loads or not pending.isEmpty():
            self.adjustments.append(pending, len(loads))

    def net_adjustments(self) -> DataFrame:
        """Return one row per trade with a nonzero net ``delta`` across all adjustments."""
        return _net_adjustments(self.adjustments.read())


def compute_trade_adjustments(
    ticks: DataFrame, quotes: DataFrame, accounts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return changes in trade counts (``delta``) when each tick uses the latest price for its symbol and timestamp.

    ``quotes`` are treated as newer than all ticks.
    """
    corrected_prices = materialize(_get_latest_prices(ticks, quotes))
    signals = materialize(
        _compute_old_and_new_signals(
            ticks.filter(approx_key_filter("symbol", corrected_prices, "symbol")),
            corrected_prices,
        )
    )
    is_unchanged = expr("price <=> old_price AND diff <=> old_diff")
    unchanged_signals = signals.filter(is_unchanged).select(
        "seq", "symbol", "ts", "price", "diff"
    )
    unpivot_sql = f"stack(2, old_price, old_diff, {CANCELLED}, price, diff, {BOOKED}) AS (price, diff, delta)"
    changed_signals = signals.filter(~is_unchanged).selectExpr(
        "seq", "symbol", "ts", unpivot_sql
    )

    buys = materialize(match_buys(changed_signals, accounts))
    replay_deltas = explode(lit([CANCELLED, BOOKED])).alias("delta")
    unchanged_lots = positions.unionByName(
        opened_positions(match_buys(unchanged_signals, accounts.filter(can_sell())))
    )
    # Within each replay, unchanged price drops join only to changed positions; changed drops join to all positions.
    lots = unchanged_lots.select(
        "*", replay_deltas, lit(True).alias("drop_changed")
    ).union(
        opened_positions(buys, "delta").withColumn(
            "drop_changed", explode(lit([True, False]))
        )
    )
    replay_signals = changed_signals.withColumn("drop_changed", lit(True)).union(
        unchanged_signals.select("*", replay_deltas, lit(False))
    )
    sells = match_sells(
        replay_signals, materialize(lots.filter(can_sell())), "delta", "drop_changed"
    )

    trades_by_side = buys.selectExpr(
        "*", "'buy' AS side", "price AS purchase_price"
    ), sells.withColumn("side", lit("sell"))
    return _net_adjustments(
        DataFrame.union(
            *(
                select_report_columns(trades, *ADJUSTMENTS_SCHEMA.names)
                for trades in trades_by_side
            )
        )
    )


def _get_latest_prices(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return ``last_price`` for each symbol and timestamp that may have conflicting prices.

    Zero prices are included because 0.0 and -0.0 compare equal but differ in sign.
    """
    combined = ticks.select(*TICKS_SCHEMA.names, lit(False).alias("is_later")).union(
        quotes.select(*TICKS_SCHEMA.names, lit(True))
    )
    prices = combined.groupBy(*QUOTE_KEY).agg(
        *(
            max_by("price", when(col("is_later") == is_later, col("seq")))
            for is_later in (True, False)
        ),
        ((F.min("price") < F.max("price")) | (F.max("price") == 0)),
    )
    candidates = prices.toDF(*QUOTE_KEY, "quoted", "archived", "may_differ").filter(
        "may_differ"
    )
    return candidates.select(
        *QUOTE_KEY, coalesce("quoted", "archived").alias("last_price")
    )


def _compute_old_and_new_signals(
    ticks: DataFrame, corrected_prices: DataFrame
) -> DataFrame:
    """Compute each tick's ``old_price`` and ``old_diff`` and its corrected ``price`` and ``diff`` with a single sort."""
    repriced = ticks.join(broadcast_if_small(corrected_prices), QUOTE_KEY, "left")
    repriced = repriced.withColumn("last_price", coalesce("last_price", "price"))
    corrected_lag_columns = [f"last_{name}" for name in PREVIOUS_PRICE_COLUMNS]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        corrected_lags = {
            name: lag("last_price", offset).over(window)
            for offset, name in enumerate(corrected_lag_columns, 1)
        }
        return previous_prices(window) | corrected_lags

    lagged_ticks = arrival_order(repriced, sample_from=ticks).with_neighbours(
        repriced, build_lag_columns, behind=HISTORY_SIZE
    )
    old_signals = with_change(lagged_ticks, name="old_diff").withColumnRenamed(
        "price", "old_price"
    )
    signals = with_change(
        old_signals.withColumnRenamed("last_price", "price"), corrected_lag_columns
    )
    return signals.select(
        "seq", "symbol", "ts", "price", "diff", "old_price", "old_diff"
    )


def _net_adjustments(adjustments: DataFrame) -> DataFrame:
    return (
        adjustments.groupBy(*TRADE_COLUMNS)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta <> 0")
    )
