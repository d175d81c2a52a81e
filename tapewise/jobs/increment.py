"""Compute signals incrementally from saved price history, so known symbols need no new warm-up period."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, count_if

from tapewise.functions.numeric import or_zero
from tapewise.jobs.ingest import quarantine_table
from tapewise.jobs.memory import REMEMBERED, PriceMemory
from tapewise.operators.parsing import (
    select_malformed_lines,
    parse_and_materialize,
    select_valid_ticks,
)
from tapewise.operators.signals import HISTORY_SIZE, previous_prices, with_change
from tapewise.schemas import INT, SIGNALS_SCHEMA, extend_schema
from tapewise.sources.outputs import AppendTable
from tapewise.sources.scratch import scratch_scope


class IncrementalSignalJob:
    """Maintains the ``prices``, ``signals`` and ``quarantine`` tables. Runs are idempotent and numbered from 0."""

    def __init__(self, spark: SparkSession, output: str):
        self.memory = PriceMemory(spark, output)
        self.signals = AppendTable(
            spark, f"{output}/signals", extend_schema(SIGNALS_SCHEMA, carried=INT)
        )
        self.quarantine = quarantine_table(spark, output)

    def start_from(self, ticks: DataFrame) -> None:
        """Save each symbol's latest archived prices as run 0. Later runs do not read the archive."""
        self.memory.remember(ticks.withColumn("received_at", col("ts")), version=0)

    @scratch_scope()
    def add(self, lines: DataFrame, run: int) -> None:
        """Append signals for the lines. ``carried`` counts each signal's lookback prices from earlier runs."""
        parsed = parse_and_materialize(lines)
        self.quarantine.append(select_malformed_lines(parsed), run)
        history, order = self.memory.with_history(select_valid_ticks(parsed), run)
        lagged_ticks = order.with_neighbours(
            history, _previous_tick_columns, behind=HISTORY_SIZE
        )
        self.signals.append(with_change(lagged_ticks).filter(~col(REMEMBERED)), run)


def _previous_tick_columns(window: WindowSpec) -> dict[str, Column]:
    carried_count = count_if(REMEMBERED).over(window.rowsBetween(-HISTORY_SIZE, -1))
    return previous_prices(window) | {"carried": or_zero(carried_count).cast("int")}
