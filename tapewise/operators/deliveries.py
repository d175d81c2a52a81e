"""Deduplicate records consumed from a partitioned topic with at-least-once delivery.

A record is identified by its partition and offset. The delivery with the lowest ``seq`` is kept, regardless
of the others' payloads. A message resent by its producer has a new offset, so it is a separate record.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod

from tapewise.operators.joins import MAX_KEY_RANGES, broadcast_if_small
from tapewise.sources.scratch import materialize

RECORD_KEY = ["partition_id", "record_offset"]


def with_redelivered(deliveries: DataFrame) -> DataFrame:
    """Add a ``redelivered`` flag that is true if the row's record was delivered earlier.

    Duplicates are detected from partition, offset and ``seq`` alone. If they fit in a broadcast, no payload is shuffled.
    """
    delivery_stats = deliveries.groupBy(*RECORD_KEY).agg(
        F.min("seq").alias("_first_seq"), count("*").alias("_times")
    )
    duplicate_keys = broadcast_if_small(
        materialize(delivery_stats.filter("_times > 1").drop("_times"))
    )
    is_redelivered = coalesce(col("seq") > col("_first_seq"), lit(False))
    return deliveries.join(duplicate_keys, RECORD_KEY, "left").select(
        *deliveries.columns, is_redelivered.alias("redelivered")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each record."""
    return with_redelivered(deliveries).filter("NOT redelivered").drop("redelivered")


def offset_range_filter(deliveries: DataFrame) -> Column:
    """Build a pushdown predicate that matches all delivered records and lets a Parquet scan skip most others.

    Offsets advance at different rates, so each partition has its own range. If there are many partitions, they share ranges.
    """
    bound_aggs = (agg_func(name) for name in RECORD_KEY for agg_func in (F.min, F.max))
    ranges = (
        deliveries.groupBy(pmod("partition_id", lit(MAX_KEY_RANGES)))
        .agg(*bound_aggs)
        .collect()
    )
    partition, offset = map(col, RECORD_KEY)
    return reduce(
        or_,
        (partition.between(*row[1:3]) & offset.between(*row[3:]) for row in ranges),
        lit(False),
    )
