"""A skew-aware inner join that stays balanced when one key dominates either input."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tapewise.functions.numeric import or_zero
from tapewise.operators.hot_keys import target_slice_count
from tapewise.session import MAX_BROADCAST_BYTES, MIN_HOT_ROWS, shuffle_partitions
from tapewise.sources.scratch import materialize

BYTES_PER_FIELD = 12
KEY_BUCKETS = 16_384
MAX_KEY_RANGES = 32


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a flat DataFrame, including full string lengths."""
    string_sizes = [
        or_zero(octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return or_zero(F.sum(sum(string_sizes, lit(BYTES_PER_FIELD * len(df.columns)))))


def fits_broadcast(df: DataFrame, at_most: float = math.inf) -> bool:
    """Check whether ``df`` can be broadcast. Skips the scan if a known upper bound of ``at_most`` bytes fits."""
    limit = MAX_BROADCAST_BYTES.get(df.sparkSession)
    return at_most <= limit or df.agg(estimate_size_bytes(df)).first()[0] <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    return broadcast(df) if fits_broadcast(df) else df


def approx_key_filter(
    column: str, build_side: DataFrame, key: str, as_ranges: bool = True
) -> Column:
    """Build a scan filter that matches every non-null ``key`` in ``build_side``, with few false positives.

    Keys are hashed into a fixed number of buckets, which bounds the filter's size for any ``build_side``.
    With ``as_ranges`` and only a few buckets, key range predicates are added so that Parquet can skip pages.
    """
    bucket_sql = f"pmod(xxhash64(`{{}}`), {KEY_BUCKETS})".format
    buckets = (
        build_side.groupBy(expr(bucket_sql(key))).agg(F.min(key), F.max(key)).collect()
    )
    if len(buckets) > KEY_BUCKETS / 2:
        return lit(True)
    in_buckets = expr(
        f"{bucket_sql(column)} IN ({', '.join(str(bucket_id) for bucket_id, _, _ in buckets) or -1})"
    )
    if not as_ranges or len(buckets) > MAX_KEY_RANGES:
        return in_buckets
    return in_buckets & reduce(
        or_, (col(column).between(low, high) for _, low, high in buckets), lit(False)
    )


def prefilter(df: DataFrame, build_side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` with the distinct keys of ``build_side`` if they can be broadcast. Otherwise keep all rows."""
    distinct_keys = materialize(build_side.select(*keys).distinct())
    return (
        df.join(broadcast(distinct_keys), list(keys), "left_semi")
        if fits_broadcast(distinct_keys)
        else df
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, balancing tasks by output size rather than input size.

    Uses a broadcast join if either side's measured size allows it, and otherwise salts
    the skewed keys. ``right`` is read more than once.
    """
    return (
        _broadcast_join(left, right, list(keys))
        if fits_broadcast(right)
        else skew_aware_join_large(left, right, keys)
    )


def skew_aware_join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join like ``skew_aware_join`` when ``right`` is known to be too large to broadcast."""
    left = materialize(prefilter(left, right, keys))
    if fits_broadcast(left):
        return _broadcast_join(right, left, list(keys))
    return _salted_join(left, materialize(right), list(keys))


def _broadcast_join(large: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition the matching rows evenly before a broadcast join, since a few may produce most of the output."""
    matched = large.join(broadcast(small.select(*keys)), keys, "left_semi")
    return matched.repartition(shuffle_partitions(large.sparkSession)).join(
        broadcast(small), keys
    )


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join with two-sided salting: each row of a skewed key gets one salt and is replicated across the other side's.

    Salts derive from the file name and row index, so duplicate rows spread out and task retries are deterministic.
    """
    location_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    salt_factors = broadcast(_compute_salt_factors(left, right, keys))
    salted_keys = [*keys, "_left", "_right"]

    def add_salts(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        own_factor, other_factor = (
            coalesce(f"{side}_parts", lit(1)) for side in (own_salt, other_salt)
        )
        return (
            df.withColumn(own_salt, location_hash)
            .join(salt_factors, xxhash64(*keys) == col("_key"), "left")
            .withColumn(own_salt, pmod(own_salt, own_factor))
            .select(
                *df.columns,
                own_salt,
                explode(sequence(lit(0), other_factor - 1)).alias(other_salt),
            )
            .repartition(shuffle_partitions(df.sparkSession), *salted_keys)
        )

    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left").hint("merge"), salted_keys
    )
    return joined.drop("_left", "_right")


def _compute_salt_factors(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each side's salt factor for keys exceeding one slice of the join output, so the result is small."""
    spark = left.sparkSession
    key_hash = xxhash64(*keys).alias("_key")
    tagged = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    # Add one to each side's count so that a key with many rows but no matches also counts as skewed.
    n_left = count_if("is_left") + 1.0
    n_right = count_if(~col("is_left")) + 1.0
    stats = materialize(
        tagged.groupBy("_key").agg(
            (n_left * n_right).alias("pairs"), (n_left / n_right).alias("ratio")
        )
    )
    (total_pairs,) = stats.agg(or_zero(F.sum("pairs"))).first()
    slice_size = max(total_pairs / target_slice_count(spark), MIN_HOT_ROWS.get(spark))

    slices = ceil(col("pairs") / slice_size)
    left_factor = least(slices, ceil(sqrt(slices * col("ratio"))))
    skewed = stats.filter(col("pairs") > slice_size)
    return skewed.select(
        "_key",
        left_factor.alias("_left_parts"),
        ceil(slices / left_factor).alias("_right_parts"),
    )
