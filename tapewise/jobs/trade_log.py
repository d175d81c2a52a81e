"""Tables derived from the trade log: deduplicated trades and daily summaries of distinct traders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)
from pyspark.sql.types import BinaryType

from tapewise.functions.times import day_of
from tapewise.schemas import DAY, LONG, TEXT, TRADES_SCHEMA, struct
from tapewise.sources.outputs import AppendTable
from tapewise.sources.tables import write_parquet

# A sketch has 2 ** HLL_PRECISION registers, for a standard error under 1%.
HLL_PRECISION = 14

SUMMARIES_SCHEMA = struct(symbol=TEXT, day=DAY, trade_count=LONG, sketch=BinaryType())


def write_deduplicated(trades: DataFrame, output: str) -> DataFrame:
    """Write deduplicated trades to a new table and return it. ``copies`` holds each trade's occurrence count."""
    return write_parquet(
        trades.groupBy(*TRADES_SCHEMA.names).agg(count("*").alias("copies")), output
    )


class TraderSummaries:
    """HyperLogLog sketches of the accounts that traded each symbol on each day.

    Sketches are mergeable, so new days and late-arriving loads do not require reprocessing older trades.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._summaries = AppendTable(spark, output, SUMMARIES_SCHEMA)

    def add(self, trades: DataFrame, load: int | str) -> None:
        grouped_trades = trades.dropna(subset=["uid", "symbol", "ts"]).groupBy(
            "symbol", day_of("ts").alias("day")
        )
        sketch = hll_sketch_agg("uid", HLL_PRECISION).alias("sketch")
        self._summaries.append(
            grouped_trades.agg(count("*").alias("trade_count"), sketch), load
        )

    def estimates(self) -> DataFrame:
        """Return approximate daily and cumulative distinct trader counts per symbol and day."""
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("symbol").orderBy("day")
        )
        return (
            self._summaries.read()
            .groupBy("symbol", "day")
            .agg(
                F.sum("trade_count").alias("trade_count"),
                hll_union_agg("sketch").alias("sketch"),
            )
            .withColumn("traders", hll_sketch_estimate("sketch"))
            .withColumn("traders_to_date", hll_sketch_estimate(cumulative_sketch))
            .drop("sketch")
        )
