"""Tests for medians, outlier clipping, clustering and balances on edge cases the query tests do not cover."""

from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import median

from tapewise.models.calibration import calibrate_thresholds
from tapewise.models.kmeans import with_clusters
from tapewise.operators.holdings import fifo_matches
from tapewise.operators.medians import exact_medians
from tapewise.reports.trades import short_holdings
from tapewise.schemas import NUMBER, TRADES_SCHEMA, struct
from tapewise.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import NOON, create_df, write_tables


def test_medians_of_large_groups_are_exact(spark):
    value_expr = f"CASE id % 4 WHEN 0 THEN exp(hash(id) / 1e8) WHEN 1 THEN id % 8 WHEN 2 THEN double('{inf}') END"
    df = spark.range(200_001).selectExpr("id % 4 AS key", f"{value_expr} AS value")
    expected_df = df.filter("value IS NOT NULL").groupBy("key").agg(median("value"))
    assert_same_rows(exact_medians(df, ["key"], "value"), expected_df)


def test_hot_symbol_clipping_is_exact_when_outliers_exceed_tail_size(
    large_scale_spark, tmp_path
):
    prices = 100 + np.random.default_rng(0).standard_cauchy(3000) / 100
    data_dir = write_tables(
        tmp_path, ticks=[(seq, "A", price, NOON) for seq, price in enumerate(prices)]
    )
    (expected,) = brute_force.symbol_threshold_calibration(data_dir)
    _, _, outlier_count, *_ = expected
    assert outlier_count > 200
    assert_same_rows(
        calibrate_thresholds(read_table(large_scale_spark, data_dir, "ticks")),
        [expected],
    )


@pytest.mark.parametrize(
    ("xs", "sizes"),
    [([0, 0, 0], [3]), ([0, 1, 1], [1, 2]), ([0, 1e-9, 1e-9, 5, 5, 5], [1, 2, 3])],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, xs, sizes):
    points_df = create_df(spark, struct(x=NUMBER, y=NUMBER), [(x, 0) for x in xs])
    assert_same_rows(
        with_clusters(points_df, 3).groupBy("cluster_id").count(), enumerate(sizes)
    )


def test_balances_keep_unit_precision_after_large_trade(spark):
    orders = [("buy", 2.0**60), ("sell", 2.0**60), ("buy", 1.0), ("sell", 2.0)]
    trades_df = create_df(
        spark,
        TRADES_SCHEMA,
        [
            (1, "one", 7.0, side, "A", quantity, NOON, seq)
            for seq, (side, quantity) in enumerate(orders)
        ],
    )
    assert_same_rows(short_holdings(trades_df), [(1, "A", 3, -1.0, -1.0, 1)])
    assert_same_rows(
        fifo_matches(trades_df),
        [(1, "A", 1, 0, 2.0**60, 7.0), (1, "A", 3, 2, 1.0, 7.0)],
    )
