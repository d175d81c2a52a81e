"""Track each symbol's recent prices in Spark's state store and publish them with the next moving average."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tapewise.functions.times import from_micros, micros
from tapewise.operators.parsing import parse_ticks_with_metrics
from tapewise.operators.scanning import Batches
from tapewise.operators.signals import HISTORY_SIZE
from tapewise.schemas import LONG, NUMBER, TEXT, TIME, struct
from tapewise.streaming.job import StatefulJob

BATCHES_PER_SUMMARY = 32

PRICES_TYPE = ArrayType(NUMBER)
SYMBOLS_SCHEMA = struct(
    symbol=TEXT,
    line_count=LONG,
    last_seq=LONG,
    last_ts=TIME,
    last_prices=PRICES_TYPE,
    next_mean=NUMBER,
)

# Pandas cannot represent the feed's full timestamp range and converts NaN to null, so timestamps
# are passed as microseconds and prices are returned as strings.
STATE_SCHEMA = struct(
    line_count=LONG, recent=ArrayType(struct(seq=LONG, micros=LONG, price=NUMBER))
)
UPDATES_SCHEMA = struct(
    symbol=TEXT,
    line_count=LONG,
    last_seq=LONG,
    micros=LONG,
    last_prices=ArrayType(TEXT),
)


class SymbolStateJob(StatefulJob):
    """Maintains one row per symbol in ``symbols``. State never expires."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = self.upsert_table("symbols", SYMBOLS_SCHEMA, ["symbol"])

    def updates(self, lines: DataFrame) -> DataFrame:
        ticks = parse_ticks_with_metrics(lines).select(
            "symbol", "seq", micros("ts").alias("micros"), "price"
        )
        next_mean = (
            aggregate("last_prices", lit(0.0), lambda total, price: total + price)
            / HISTORY_SIZE
        )
        return (
            ticks.mapInArrow(
                _keep_latest_lines,
                struct(
                    symbol=TEXT, seq=LONG, micros=LONG, price=NUMBER, stands_for=LONG
                ),
            )
            .groupBy("symbol")
            .applyInPandasWithState(
                _update_symbol_state,
                UPDATES_SCHEMA,
                STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .withColumns(
                {
                    "last_ts": from_micros("micros"),
                    "last_prices": col("last_prices").cast(PRICES_TYPE),
                }
            )
            .withColumn("next_mean", next_mean)
        )


def _keep_latest_lines(batches: Batches) -> Batches:
    """Keep only the latest ticks per symbol in each chunk to reduce shuffle size.

    ``stands_for`` holds the symbol's row count for the chunk on its latest tick, and 0 on the others.
    """
    for chunk in batched(batches, BATCHES_PER_SUMMARY):
        ticks = pa.concat_batches(chunk)
        symbol_ids = ticks["symbol"].dictionary_encode().indices.to_numpy()
        sort_indices = np.lexsort((ticks["seq"].to_numpy(), symbol_ids))
        counts = np.bincount(symbol_ids)
        recency_rank = np.repeat(np.cumsum(counts) - 1, counts) - np.arange(len(ticks))
        is_recent = recency_rank < HISTORY_SIZE
        partial_counts = np.where(
            recency_rank == 0, counts[symbol_ids[sort_indices]], 0
        )
        yield ticks.take(sort_indices[is_recent]).append_column(
            "stands_for", pa.array(partial_counts[is_recent])
        )


def _update_symbol_state(
    key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    line_count, recent_ticks = state.getOption or (0, [])
    for pdf in frames:
        line_count += int(pdf["stands_for"].sum())
        new_ticks = zip(
            *(pdf[column].tolist() for column in ("seq", "micros", "price"))
        )
        recent_ticks = sorted([*map(tuple, recent_ticks), *new_ticks], reverse=True)[
            :HISTORY_SIZE
        ]
    state.update((line_count, recent_ticks))
    seqs, timestamps, prices = zip(*recent_ticks)
    yield pd.DataFrame(
        [(*key, line_count, seqs[0], timestamps[0], list(map(repr, prices)))],
        columns=UPDATES_SCHEMA.names,
    )
