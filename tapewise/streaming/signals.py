"""Streaming signal jobs: standard, legacy, deduplicated and expiring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lit

from tapewise.functions.times import exceeds_duration
from tapewise.jobs.memory import REMEMBERED, PriceMemory, SlotMemory
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.signal_variants import expiring_signals
from tapewise.schemas import (
    FLAG,
    INT,
    SIGNALS_SCHEMA,
    TICKS_SCHEMA,
    TIME,
    extend_schema,
)
from tapewise.sources.outputs import print_rows
from tapewise.sources.scratch import materialize
from tapewise.streaming.clock import FeedClock
from tapewise.streaming.job import FeedJob

RETRY_WINDOW = timedelta(minutes=10)


class SignalJob(FeedJob):
    """Appends each tick's signal to ``signals``, or prints it instead if ``console`` is set."""

    schema = SIGNALS_SCHEMA
    memory_type = PriceMemory

    def __init__(self, spark: SparkSession, output: str, console: bool = False):
        super().__init__(spark, output)
        self.console = console
        self.memory = self.memory_type(spark, output)
        self.signals = self.append_table("signals", self.schema)

    def signals_of(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        return self.memory.signals(ticks, batch_id)

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        signals = self.signals_of(ticks, batch_id).select(*self.schema.names)
        if self.console:
            print_rows(signals.orderBy("seq"))
        else:
            self.signals.append(signals, batch_id)

    def result(self) -> DataFrame:
        return self.signals.read()


class SharedCursorJob(SignalJob):
    """Appends the legacy signals, in which all symbols share one cursor over their price slots."""

    schema = extend_schema(SIGNALS_SCHEMA, slot=INT)
    memory_type = SlotMemory


class DeduplicatedSignalJob(SignalJob):
    """Deduplicates producer retries before computing and appending signals.

    A retry has the same symbol, event time and price as a tick received at most ``RETRY_WINDOW`` earlier.
    Each batch reads only the range of the ``seen`` table that could contain such a tick.
    """

    def __init__(self, spark: SparkSession, output: str, console: bool = False):
        super().__init__(spark, output, console)
        self.clock = FeedClock(spark, output)
        self.seen = self.append_table(
            "seen", extend_schema(TICKS_SCHEMA, received_at=TIME)
        )

    def signals_of(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        ticks = self.seen.append(ticks, batch_id)
        self.clock.record(ticks, batch_id)
        min_batch_id, min_seq = self.clock.reach_back(batch_id, RETRY_WINDOW)
        previous_ticks = self.seen.read(range(min_batch_id, batch_id)).filter(
            col("seq") >= min_seq
        )

        ticks_with_history = ticks.withColumn("is_new", lit(True)).unionByName(
            previous_ticks.withColumn("is_new", lit(False))
        )
        ticks_with_lag = KeyedOrder.measure(
            ticks_with_history, ["symbol", "ts", "price"], "seq"
        ).with_neighbours(
            ticks_with_history,
            lambda window: {"twin_received_at": lag("received_at").over(window)},
            behind=1,
        )
        is_original = col("twin_received_at").isNull() | exceeds_duration(
            "twin_received_at", "received_at", RETRY_WINDOW
        )
        deduplicated_ticks = materialize(
            ticks_with_lag.filter(col("is_new") & is_original).select(*ticks.columns)
        )
        return super().signals_of(deduplicated_ticks, batch_id)


class ExpiringSignalJob(SignalJob):
    """Appends signals, expiring a symbol's history after a day of inactivity and averaging only available prices."""

    schema = extend_schema(SIGNALS_SCHEMA, filled=INT, expired=FLAG)

    def signals_of(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        return expiring_signals(*self.memory.with_history(ticks, batch_id)).filter(
            ~col(REMEMBERED)
        )
