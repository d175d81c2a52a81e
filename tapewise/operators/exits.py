"""Find the later ticks below each entry's threshold without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapewise.functions.numeric import or_zero
from tapewise.operators.joins import prefilter
from tapewise.operators.ordering import KeyedOrder, union_with_flag
from tapewise.operators.thresholds import NODE, with_tree_nodes
from tapewise.sources.scratch import materialize


def with_later_exits(
    entries: DataFrame, ticks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each entry, count the later ticks whose ``move`` is below its ``threshold`` and find the first one.

    Both inputs must contain ``keys`` and ``seq``. Ticks also need ``exit``, a struct whose first
    field is their seq. Returns every entry with its ``exits`` count and first ``exit``.
    """
    entry_keys = [*keys, "seq", "threshold"]
    distinct_entries = entries.select(*entry_keys).dropna(subset=list(keys)).distinct()
    entry_nodes, tick_nodes = with_tree_nodes(
        distinct_entries, "threshold", ticks, "move"
    )
    tick_nodes = prefilter(
        tick_nodes.select(*keys, NODE, "seq", "exit"), entry_nodes, [*keys, NODE]
    )
    events = materialize(union_with_flag(tick_nodes, entry_nodes, "is_holder"))

    latest_first = (
        KeyedOrder.measure(events, [*keys, NODE], "seq").then_by("is_holder").reversed()
    )
    scanned = latest_first.with_running(
        events, exits=("sum", (~col("is_holder")).cast("int")), exit=("last", "exit")
    )
    exit_stats = (
        scanned.filter(col("is_holder") & (col("exits") > 0))
        .groupBy(*entry_keys)
        .agg(F.sum("exits").alias("exits"), F.min("exit").alias("exit"))
    )
    # Materialize first: Spark's skew join optimization does not apply directly on top of an aggregate.
    return entries.join(materialize(exit_stats), entry_keys, "left").withColumn(
        "exits", or_zero("exits")
    )
