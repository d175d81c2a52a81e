"""Rank values against thresholds and rewrite ``threshold > value`` as an equi-join condition.

One rank exceeds another if and only if it has a 1 at the most significant bit where they differ. Each
row is therefore replicated once per bit that could decide the comparison, keyed by its higher bits. A
threshold and a value share exactly one ``node`` if the threshold is greater, and none otherwise, at the
cost of logarithmic row replication. This is the decomposition used by Fenwick trees.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode

from tapewise.functions.bands import Bands
from tapewise.operators.joins import skew_aware_join
from tapewise.operators.ordering import KeyedOrder
from tapewise.session import MAX_INLINE_LEVELS
from tapewise.sources.scratch import materialize

NODE = "node"
RANK = "rank"


class Levels:
    """The distinct non-null values of a threshold column, inlined in the plan if few and materialized otherwise."""

    def __init__(self, levels: Bands | DataFrame):
        self._levels = levels
        self.count = len(levels) if isinstance(levels, Bands) else levels.count()

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> list["Levels"]:
        """Compute the levels of each column in a single pass."""
        values = df.select(posexplode(array(*columns)).alias("_column", "_number"))
        levels = values.filter("_number IS NOT NULL").distinct()
        indices = range(len(columns))
        limit = MAX_INLINE_LEVELS.get(df.sparkSession)
        collected = levels.take(limit + 1)
        if len(collected) <= limit:
            return [
                cls(
                    Bands.of(
                        level
                        for column_index, level in collected
                        if column_index == index
                    )
                )
                for index in indices
            ]
        materialized = materialize(levels)
        return [
            cls(materialized.filter(col("_column") == index).select("_number"))
            for index in indices
        ]

    def with_rank(
        self, df: DataFrame, column: str, inclusive: bool = True
    ) -> DataFrame:
        """Add ``rank``, the number of levels below the value in ``column``, or at or below it if ``inclusive``.

        Rows where ``column`` is null are dropped.
        """
        df = df.filter(col(column).isNotNull())
        if isinstance(self._levels, Bands):
            return self._levels.with_band(df, RANK, f"`{column}`", inclusive=inclusive)

        df = materialize(df)
        combined = self._levels.withColumn("_is_level", lit(1)).union(
            df.select(column, lit(0))
        )
        values = materialize(
            combined.groupBy("_number").agg(F.max("_is_level").alias("_is_level"))
        )
        running_counts = KeyedOrder.measure(values, [], "_number").with_running(
            values, _up_to=("sum", "_is_level")
        )
        rank = col("_up_to") if inclusive else col("_up_to") - col("_is_level")
        ranks = materialize(
            running_counts.select(col("_number").alias(column), rank.alias(RANK))
        )
        return skew_aware_join(df, ranks, [column])


def with_tree_nodes(
    thresholds: DataFrame,
    threshold_column: str,
    probes: DataFrame,
    value_column: str,
    above: bool = False,
    node: str = NODE,
    levels: Levels | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides so that joining on ``node`` matches each threshold to the probes below it.

    With ``above``, thresholds match the probes above them instead. Ranks start at the least selective
    threshold, so a probe that matches few thresholds produces few rows. Pass ``levels`` covering all
    threshold values to avoid an extra scan of ``thresholds``.
    """
    levels = levels or Levels.of(thresholds, threshold_column)[0]
    rank = f"`{RANK}`" if above else f"{levels.count} - `{RANK}`"
    high_bits = f"shiftright({rank}, _bit)"

    def explode_to_nodes(df: DataFrame, column: str, bit_value: int) -> DataFrame:
        return (
            levels.with_rank(df, column, inclusive=not above)
            .filter(f"{rank} >= {bit_value}")
            .withColumn(
                "_bit",
                explode(expr(f"sequence(0, {max(levels.count, 1).bit_length() - 1})")),
            )
            .filter(f"{high_bits} & 1 = {bit_value}")
            .select(*df.columns, expr(f"shiftleft({high_bits} | 1, _bit)").alias(node))
            .filter(col(node) <= levels.count)
        )

    return explode_to_nodes(
        thresholds, threshold_column, bit_value=0
    ), explode_to_nodes(probes, value_column, bit_value=1)
