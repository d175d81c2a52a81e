"""Tests that the physical plans of the core queries scale to very large inputs."""

import re

import numpy as np
import pytest

from tapewise.operators.hot_keys import MAX_SLICES, SPLITS_PER_SLICE, HotKeys
from tapewise.plans import accounts, signals, trading
from tests.compare import get_query_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_METHOD_BYTES = 8000

MATCHING_QUERIES = [
    trading.buy_transactions,
    trading.buy_unmatched,
    trading.buys_point_in_time,
    trading.sell_transactions,
    accounts.signal_fanout,
]


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_max_method_size(df) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


def test_signals_use_one_scan_and_one_shuffle_with_or_without_hot_symbols(
    any_spark, awkward_dir
):
    plan = get_query_plan(signals.tick_signals(any_spark, awkward_dir))
    assert [
        count_plan_nodes(plan, node_name)
        for node_name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 1]


def test_unused_columns_are_pruned(any_spark, awkward_dir):
    plan = get_query_plan(signals.tick_moving_mean(any_spark, awkward_dir))
    assert "ReadSchema: struct<seq:bigint,symbol:string,price:double>" in plan


@pytest.mark.parametrize("query", MATCHING_QUERIES)
def test_matching_queries_use_equi_joins_and_stay_within_jit_limit(
    spark, sample_dir, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    result_df = query(session, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|lambdafunction",
        get_query_plan(result_df),
    )
    assert get_max_method_size(result_df) < MAX_METHOD_BYTES


def test_max_split_boundaries_are_constant_folded_and_stay_within_jit_limit(spark):
    positions_by_key = dict.fromkeys(
        range(SPLITS_PER_SLICE), np.arange(5.0 * MAX_SLICES)
    )
    hot_keys = HotKeys(
        "xxhash64(key)", "double(seq)", positions_by_key, places_per_piece=5
    )
    padded_df = hot_keys.with_overlap(
        spark.range(9).selectExpr("string(id) AS key", "id AS seq"), 5, 5
    )
    assert "split(" not in get_query_plan(padded_df)
    assert get_max_method_size(padded_df) < MAX_METHOD_BYTES
