"""Deduplication and upsert helpers for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns``. Tied rows must be exact duplicates.

    Uses an aggregate so that versions of a hot key are combined before the shuffle.
    """
    agg_exprs = [
        max_by(column, _version_key(version_columns)).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def get_rows_to_upsert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the source rows whose key is missing from the target or whose version is newer than the target's."""
    target_versions = target.select(
        *keys, _version_key(version_columns).alias("_stored")
    )
    joined = source.join(target_versions, list(keys), "left")
    return joined.filter(
        col("_stored").isNull() | (_version_key(version_columns) > col("_stored"))
    ).select(*source.columns)


def _version_key(version_columns: Sequence[str]) -> Column:
    return (
        struct(*version_columns)
        if len(version_columns) > 1
        else col(version_columns[0])
    )
