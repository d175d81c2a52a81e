"""Streaming aggregations: price bars, signal counts and holdings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, max_by, min_by

from tapewise.functions.numeric import finite_or_null, is_finite, or_zero
from tapewise.functions.times import HOUR, interval, truncate_to_period, time_literal
from tapewise.jobs.memory import PriceMemory
from tapewise.operators.holdings import HOLDING_KEY, affects_holding, side_total
from tapewise.operators.parsing import is_late, parse_ticks_with_metrics
from tapewise.operators.signals import is_sell_side
from tapewise.schemas import (
    LONG,
    NUMBER,
    TEXT,
    TICKS_SCHEMA,
    TIME,
    extend_schema,
    struct,
)
from tapewise.streaming.job import FeedJob, StatefulJob

QUARTER_HOUR = timedelta(minutes=15)

BARS_SCHEMA = struct(
    symbol=TEXT,
    bar_start=TIME,
    open_price=NUMBER,
    high_price=NUMBER,
    low_price=NUMBER,
    close_price=NUMBER,
    line_count=LONG,
)
WINDOWS_SCHEMA = struct(
    symbol=TEXT, window_start=TIME, buy_signals=LONG, sell_signals=LONG, max_diff=NUMBER
)
HOLDINGS_SCHEMA = struct(
    uid=LONG,
    symbol=TEXT,
    trade_count=LONG,
    bought=NUMBER,
    sold=NUMBER,
    net_quantity=NUMBER,
    last_seq=LONG,
)


class PriceBarJob(StatefulJob):
    """Maintains 15-minute OHLC bars per symbol in ``bars``. There is no watermark, so late data is never dropped."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = self.upsert_table("bars", BARS_SCHEMA, ["symbol", "bar_start"])

    def updates(self, lines: DataFrame) -> DataFrame:
        sort_key = F.struct("ts", "seq")
        return (
            parse_ticks_with_metrics(lines)
            .filter(is_finite("price"))
            .groupBy(
                "symbol", truncate_to_period("ts", QUARTER_HOUR).alias("bar_start")
            )
            .agg(
                min_by("price", sort_key).alias("open_price"),
                F.max("price").alias("high_price"),
                F.min("price").alias("low_price"),
                max_by("price", sort_key).alias("close_price"),
                count("*").alias("line_count"),
            )
        )


class HoldingsJob(StatefulJob):
    """Maintains the net quantity per account and symbol in ``holdings`` from a stream of booked trades."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = self.upsert_table("holdings", HOLDINGS_SCHEMA, HOLDING_KEY)

    def updates(self, trades: DataFrame) -> DataFrame:
        return (
            trades.filter(affects_holding())
            .groupBy(*HOLDING_KEY)
            .agg(
                count("*").alias("trade_count"),
                side_total("buy").alias("bought"),
                side_total("sell").alias("sold"),
                F.max("seq").alias("last_seq"),
            )
            .withColumn("net_quantity", col("bought") - col("sold"))
        )


class SignalWindowJob(FeedJob):
    """Maintains per-symbol signal counts in ``windows``, over one-hour event-time windows with a 15-minute slide.

    Late ticks still contribute to price history, but are written to the ``late`` table instead of being
    counted. Lateness is evaluated per tick because, with a watermark, a single future-dated tick could
    cause all others to be dropped.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.memory = PriceMemory(spark, output)
        self.windows = self.upsert_table(
            "windows", WINDOWS_SCHEMA, ["symbol", "window_start"]
        )
        self.late = self.append_table(
            "late", extend_schema(TICKS_SCHEMA, received_at=TIME)
        )

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        self.late.append(ticks.filter(is_late()), batch_id)
        (min_ts,) = ticks.filter(~is_late()).agg(F.min("ts")).first()
        stored_counts = self.windows.read(
            before=batch_id,
            where=col("window_start") > time_literal(min_ts) - interval(HOUR),
        )
        batch_counts = _count_signals_per_window(
            self.memory.signals(ticks, batch_id).filter(~is_late())
        )
        merged_counts = batch_counts.join(
            stored_counts, self.windows.keys, "left"
        ).select(
            *self.windows.keys,
            *(
                (batch_counts[name] + or_zero(stored_counts[name])).alias(name)
                for name in ("buy_signals", "sell_signals")
            ),
            greatest(batch_counts["max_diff"], stored_counts["max_diff"]).alias(
                "max_diff"
            ),
        )
        self.windows.upsert(merged_counts, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def _count_signals_per_window(signals: DataFrame) -> DataFrame:
    """Count signals per symbol and sliding window.

    Signals are pre-aggregated into 15-minute buckets, so only the aggregates fan out to four windows each.
    """
    bucket_counts = signals.groupBy(
        "symbol", truncate_to_period("ts", QUARTER_HOUR).alias("quarter")
    ).agg(
        count_if(~is_sell_side()).alias("buy_signals"),
        count_if(is_sell_side()).alias("sell_signals"),
        F.max(finite_or_null("diff")).alias("max_diff"),
    )
    window = F.window(
        "quarter", f"{HOUR.seconds} seconds", f"{QUARTER_HOUR.seconds} seconds"
    )
    return bucket_counts.groupBy("symbol", window["start"].alias("window_start")).agg(
        F.sum("buy_signals").alias("buy_signals"),
        F.sum("sell_signals").alias("sell_signals"),
        F.max("max_diff").alias("max_diff"),
    )
