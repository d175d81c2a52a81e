"""Tests that windows over split hot keys match standard Spark windows and that each split stays small."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, lit

from tapewise.operators.hot_keys import SPLIT_ID, HotKeys
from tapewise.operators.ordering import KeyedOrder
from tests.compare import assert_same_rows

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def rows(large_scale_spark):
    """Return a DataFrame too large to sample in full, where a third of the keys are equal and a tenth are null."""
    return large_scale_spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE string(id % 500) END AS key",
        "id * id - 1000 AS seq",
        "IF(id % 11 = 0, pmod(hash(id), 1000), NULL) AS value",
        "IF(id % 20001 = 0, id, NULL) AS rare",
    )


def make_lag_lead_columns(lag: int, lead: int):
    return lambda window: {
        "before": F.lag("seq", lag).over(window),
        "after": F.lead("seq", lead).over(window),
    }


def make_reference_window(descending: bool = False):
    return Window.partitionBy("key").orderBy(desc("seq") if descending else "seq")


def assert_dataframes_equal(actual_df, expected_df) -> None:
    assert_same_rows(actual_df.exceptAll(expected_df), expected_df.exceptAll(actual_df))


def test_hot_key_splits_have_bounded_size_and_overlap(rows):
    hot_keys = HotKeys.measure(rows, ["key"], "seq")
    assert_same_rows(
        rows.filter(hot_keys.is_hot()).select("key").distinct(), [("hot",), (None,)]
    )
    split_sizes_df = (
        hot_keys.with_overlap(rows, before=5, after=0).groupBy("key", SPLIT_ID).count()
    )
    max_rows, total_rows = split_sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < ROW_COUNT / 30
    assert total_rows < ROW_COUNT * 1.02


def test_small_table_has_no_hot_keys(spark):
    assert not HotKeys.measure(
        spark.range(1000).selectExpr("1 AS key", "id AS seq"), ["key"], "seq"
    )


@pytest.mark.parametrize(
    ("behind", "ahead", "descending"), [(5, 1, False), (1, 20, True), (700, 0, False)]
)
def test_lag_and_lead_match_reference_window(rows, behind, ahead, descending):
    order = KeyedOrder.measure(rows, ["key"], "seq")
    build_columns = make_lag_lead_columns(behind, ahead)
    actual_df = (order.reversed() if descending else order).with_neighbours(
        rows, build_columns, behind, ahead
    )
    assert_dataframes_equal(
        actual_df, rows.withColumns(build_columns(make_reference_window(descending)))
    )


def test_lag_and_lead_on_subset_of_measured_rows(rows):
    subset_df = rows.filter("value < 50")
    build_columns = make_lag_lead_columns(5, 5)
    actual_df = KeyedOrder.measure(rows, ["key"], "seq").with_neighbours(
        subset_df, build_columns, 5, 5
    )
    assert_dataframes_equal(
        actual_df, subset_df.withColumns(build_columns(make_reference_window()))
    )


@pytest.mark.parametrize(("inclusive", "descending"), [(True, False), (False, True)])
def test_running_aggregates_match_reference_window(rows, inclusive, descending):
    order = KeyedOrder.measure(rows, ["key"], "seq")
    aggs = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "rare"),
        "last": ("last", "rare"),
    }
    actual_df = (order.reversed() if descending else order).with_running(
        rows, inclusive=inclusive, **aggs
    )

    window = make_reference_window(descending).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    reference_aggs = (
        F.sum("value"),
        F.min("value"),
        F.max("rare"),
        last("rare", ignorenulls=True),
    )
    assert_dataframes_equal(
        actual_df, rows.select("*", *(agg.over(window) for agg in reference_aggs))
    )


def test_global_ordering_is_split_like_a_hot_key(spark):
    df = spark.range(5000).selectExpr("id", "id * 7 AS seq")
    order = KeyedOrder.measure(df, [], "seq")
    assert order.hot
    assert (
        order.with_running(df, number=("sum", lit(1))).filter("number = id + 1").count()
        == 5000
    )
