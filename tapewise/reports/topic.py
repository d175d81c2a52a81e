"""Delivery health of the feed's partitioned topic, and the impact of redeliveries on signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from tapewise.functions.numeric import or_zero
from tapewise.functions.times import day_of, micros
from tapewise.operators.deliveries import with_redelivered
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.parsing import parse_ticks
from tapewise.operators.signals import is_sell_side, with_signals
from tapewise.sources.scratch import materialize


def partition_health(deliveries: DataFrame) -> DataFrame:
    """Count records, redeliveries, skipped offsets and out-of-order timestamps per partition and arrival day.

    A record is ``backdated`` if one at a lower offset has a later timestamp. Message payloads are never read,
    and large partitions are split into offset ranges.
    """
    flagged = materialize(with_redelivered(deliveries.drop("value")))
    records = flagged.filter("NOT redelivered")
    with_running_max = KeyedOrder.measure(
        records, ["partition_id"], "record_offset"
    ).with_running(
        records,
        inclusive=False,
        previous_offset=("max", "record_offset"),
        clock=("max", "received_at"),
    )
    backdated_us = greatest(micros("clock") - micros("received_at"), lit(0))
    return (
        with_running_max.unionByName(
            flagged.filter("redelivered"), allowMissingColumns=True
        )
        .groupBy("partition_id", day_of("received_at").alias("day"))
        .agg(
            count_if(~col("redelivered")).alias("records"),
            count_if("redelivered").alias("redeliveries"),
            or_zero(F.sum(col("record_offset") - col("previous_offset") - 1)).alias(
                "skipped_offsets"
            ),
            count_if(backdated_us > 0).alias("backdated"),
            F.max(backdated_us).alias("max_backdated_us"),
        )
    )


def redelivery_impact(deliveries: DataFrame) -> DataFrame:
    """For each symbol with redeliveries, count the signal errors of a consumer that does not deduplicate.

    Each redelivery produces an ``extra`` signal. It also enters the moving average, so the signals of later
    records are ``changed``, and some of them are ``flipped`` between buy and sell.
    """
    ticks = materialize(
        parse_ticks(with_redelivered(deliveries)).select(
            "seq", "symbol", "price", "redelivered"
        )
    )
    delivered_signals = materialize(
        with_signals(ticks).select(*ticks.columns, col("diff").alias("delivered_diff"))
    )
    return (
        with_signals(delivered_signals.filter("NOT redelivered"))
        .unionByName(delivered_signals.filter("redelivered"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            count_if(~col("redelivered")).alias("signals"),
            count_if("redelivered").alias("extra"),
            count_if(col("diff") != col("delivered_diff")).alias("changed"),
            count_if(is_sell_side() != is_sell_side("delivered_diff")).alias("flipped"),
        )
        .filter("extra > 0")
    )
