"""Tests that the skew-aware join returns the same rows under every strategy and respects the broadcast limit."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tapewise.operators.joins import skew_aware_join, fits_broadcast
from tapewise.session import MAX_BROADCAST_BYTES, MIN_HOT_ROWS
from tests.compare import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def session(spark):
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_BROADCAST_BYTES.key, 1000)
    limited_session.conf.set(MIN_HOT_ROWS.key, 10)
    return limited_session


def test_broadcast_size_uses_string_byte_length(session):
    assert fits_broadcast(session.sql("SELECT repeat('x', 900) AS name"))
    assert not fits_broadcast(session.sql("SELECT repeat('\u00e9', 900) AS name"))


@pytest.mark.parametrize(
    ("left_rows", "right_rows", "tiled"),
    [(300, 20, False), (20, 300, False), (300, 300, True)],
)
def test_skew_aware_join_matches_inner_join(session, left_rows, right_rows, tiled):
    left_df = session.range(left_rows).selectExpr(
        "nullif(id % 7, 3) AS key", "id DIV 14 AS a"
    )
    right_df = session.range(right_rows).selectExpr(
        "nullif(id % 5 - 1, 3) AS key", "id AS b"
    )
    joined_df = skew_aware_join(left_df, right_df, ["key"]).select("key", "a", "b")
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == tiled
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_hot_key_output_is_spread_across_partitions(large_scale_spark):
    skewed_df = large_scale_spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    partition_sizes_df = (
        skew_aware_join(skewed_df, skewed_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    max_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 1000 * 1000 + 2000
    assert max_rows < total_rows / 4
