"""Streaming alerts for bursts of strong signals, false breakouts and inactive symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, when

from tapewise.functions.times import interval, exceeds_duration, time_literal
from tapewise.functions.versions import get_latest_per_key
from tapewise.jobs.memory import REMEMBERED, PriceMemory
from tapewise.operators.episodes import (
    REVERSAL_SPAN,
    merge_bursts,
    to_singleton_bursts,
    with_reversing_drop,
)
from tapewise.operators.signals import is_sell_side, is_strong
from tapewise.schemas import FLAG, LONG, NUMBER, TEXT, TIME, extend_schema, struct
from tapewise.sources.scratch import materialize
from tapewise.streaming.clock import FeedClock
from tapewise.streaming.job import FeedJob

SILENCE_THRESHOLD = timedelta(hours=2)

BURSTS_SCHEMA = struct(
    symbol=TEXT,
    first_seq=LONG,
    started_at=TIME,
    ended_at=TIME,
    rises=LONG,
    drops=LONG,
    peak=NUMBER,
    last_at=TIME,
)
STRONG_SIGNALS_SCHEMA = struct(
    seq=LONG, symbol=TEXT, price=NUMBER, diff=NUMBER, received_at=TIME
)
REVERSALS_SCHEMA = extend_schema(
    STRONG_SIGNALS_SCHEMA, drop_seq=LONG, drop_price=NUMBER, drop_diff=NUMBER
)
SILENCES_SCHEMA = struct(
    symbol=TEXT,
    last_seq=LONG,
    last_price=NUMBER,
    silent_from=TIME,
    resumed_at=TIME,
    raised=FLAG,
)


class BurstJob(FeedJob):
    """Maintains one row per burst of strong signals in ``bursts``, starting with the burst's first signal.

    Only a symbol's latest burst can still be extended, so it is also stored in ``open_bursts``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.memory = PriceMemory(spark, output)
        self.bursts = self.upsert_table("bursts", BURSTS_SCHEMA, ["first_seq"])
        self.open_bursts = self.upsert_table("open_bursts", BURSTS_SCHEMA, ["symbol"])

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        new_bursts = materialize(
            to_singleton_bursts(
                self.memory.signals(ticks, batch_id).filter(is_strong())
            )
        )
        open_bursts = self.open_bursts.read(before=batch_id).join(
            new_bursts.select("symbol").distinct(), "symbol", "left_semi"
        )
        bursts = materialize(merge_bursts(new_bursts.unionByName(open_bursts)))
        self.bursts.upsert(bursts, batch_id)
        self.open_bursts.upsert(
            get_latest_per_key(bursts, ["symbol"], ["first_seq"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("last_at")


class ReversalJob(FeedJob):
    """Records each strong rise in ``reversals`` and updates it when a reversing drop arrives."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.memory = PriceMemory(spark, output)
        self.reversals = self.upsert_table("reversals", REVERSALS_SCHEMA, ["seq"])

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        strong_signals = materialize(
            self.memory.signals(ticks, batch_id)
            .filter(is_strong())
            .select(*STRONG_SIGNALS_SCHEMA.names)
        )
        drops = strong_signals.filter(is_sell_side())
        (first_drop_at,) = drops.agg(F.min("received_at")).first()
        in_lookback = col("received_at") >= time_literal(first_drop_at) - interval(
            REVERSAL_SPAN
        )
        unmatched_rises = self.reversals.read(
            before=batch_id, where=in_lookback
        ).filter(col("drop_seq").isNull())
        rises = strong_signals.filter(~is_sell_side()).unionByName(
            unmatched_rises.select(*strong_signals.columns)
        )
        self.reversals.upsert(with_reversing_drop(rises, drops), batch_id)

    def result(self) -> DataFrame:
        return self.reversals.read().drop("received_at")


class SilenceJob(FeedJob):
    """Writes an alert to ``silences`` once a symbol is inactive for more than ``SILENCE_THRESHOLD`` of feed time.

    The symbol's next tick closes the alert. If that tick was actually received within the threshold,
    the alert is retracted by upserting it with ``raised`` set to false.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.clock = FeedClock(spark, output)
        self.memory = PriceMemory(spark, output, depth=1, every_symbol=True)
        self.silences = self.upsert_table("silences", SILENCES_SCHEMA, ["last_seq"])

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        self.clock.record(ticks, batch_id)
        previous_feed_time, feed_time = map(
            time_literal, self.clock.before_and_after(batch_id)
        )
        ticks_with_history, order = self.memory.with_history(ticks, batch_id)
        gaps = order.with_neighbours(
            ticks_with_history,
            lambda window: {"resumed_at": lead("received_at").over(window)},
            ahead=1,
        )
        is_raised = exceeds_duration(
            "received_at", coalesce("resumed_at", feed_time), SILENCE_THRESHOLD
        )
        was_raised = col(REMEMBERED) & exceeds_duration(
            "received_at", previous_feed_time, SILENCE_THRESHOLD
        )
        alert_updates = gaps.filter(
            when(was_raised, col("resumed_at").isNotNull()).otherwise(is_raised)
        )
        column_mapping = {
            "original_seq": "last_seq",
            "price": "last_price",
            "received_at": "silent_from",
        }
        self.silences.upsert(
            alert_updates.withColumn("raised", is_raised).withColumnsRenamed(
                column_mapping
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.silences.read().filter("raised").drop("raised")
