"""Exact medians of groups too large for Spark's ``median``, which holds a group's values in memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, percentile_approx, when

from tapewise.operators.ordering import KeyedOrder
from tapewise.sources.scratch import materialize

# Two approximate percentiles, each further from 0.5 than the approximation error, bound the exact median.
ACCURACY = 2000
MEDIAN_QUANTILE_BOUNDS = [0.5 - 3 / ACCURACY, 0.5 + 3 / ACCURACY]


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for an even count.

    The number of groups must be bounded, since one row per group is broadcast. ``df`` is read twice:
    once to bound the median, and once to rank the few values within the bounds and count the rest.
    """
    keys, value = list(keys), col(column)
    non_null = df.filter(value.isNotNull())
    bounds = non_null.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(value, MEDIAN_QUANTILE_BOUNDS, ACCURACY).alias("_bracket"),
    )
    lower_bound = col("_bracket")[0]
    upper_bound = col("_bracket")[1]
    clamped = (
        when(value < lower_bound, -math.inf)
        .when(value > upper_bound, math.inf)
        .otherwise(value)
    )
    value_counts = materialize(
        non_null.join(broadcast(bounds), keys)
        .groupBy(*keys, "_size", clamped.alias(column))
        .count()
    )
    ranked = KeyedOrder.measure(value_counts, keys, column).with_running(
        value_counts, _up_to=("sum", "count")
    )
    lower_median = F.min(when(2 * col("_up_to") >= col("_size"), value))
    upper_median = F.min(when(2 * col("_up_to") > col("_size"), value))
    return ranked.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )
