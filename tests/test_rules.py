"""Tests for the signal, buy rule and sell rule against hand-computed results."""

from math import inf, nan

import pytest

from tapewise.operators.buying import (
    match_buys,
    match_buys_legacy,
    opened_positions,
    unmatched_buys,
)
from tapewise.operators.selling import match_sells, match_sells_legacy, sell_trades
from tapewise.operators.signals import side, with_signals
from tapewise.schemas import ACCOUNTS_SCHEMA, POSITIONS_SCHEMA, SIGNALS_SCHEMA
from tests.compare import assert_same_rows
from tests.tables import NOON, create_df, create_ticks_df


def create_signal_df(spark, price: float, diff: float):
    return create_df(spark, SIGNALS_SCHEMA, [(100, "A", price, diff, NOON)])


def accounts(spark, *settings: tuple):
    """Create an accounts DataFrame from (funds, buy, sell) tuples, with uids starting at 0."""
    return create_df(
        spark,
        ACCOUNTS_SCHEMA,
        [(uid, f"user {uid}", *values) for uid, values in enumerate(settings)],
    )


def create_position_row(
    uid, sell, seq=1, symbol="A", price=50.0, quantity=4.0
) -> tuple:
    return uid, symbol, price, quantity, NOON, sell, seq


@pytest.mark.parametrize(
    ("prices", "diffs"),
    [
        pytest.param(
            [10, 20, 30, 40, 50, 60, 70],
            [inf, 9.0, 4.0, 7 / 3, 1.5, 1.0, 0.75],
            id="warm-up",
        ),
        pytest.param(
            [0.5] * 5 + [1.0],
            [inf, 4.0, 1.5, 2 / 3, 0.25, 0.0],
            id="change equal to the price",
        ),
        pytest.param([0, 5, 0], [nan, inf, -1.0], id="zero prices"),
        pytest.param(
            [inf] + [2] * 6,
            [0.0] + [nan] * 5 + [0.0],
            id="an infinity is forgotten after five ticks",
        ),
    ],
)
def test_computes_signal_diffs(spark, prices, diffs):
    assert_same_rows(
        with_signals(create_ticks_df(spark, prices)).select("seq", "diff"),
        enumerate(diffs),
    )


def test_only_negative_changes_are_sell_signals(spark):
    sides_df = with_signals(create_ticks_df(spark, [-1, 0, 1], "ABC")).select(
        "diff", side()
    )
    assert_same_rows(sides_df, [(-inf, "sell"), (nan, "buy"), (inf, "buy")])


def test_buy_conditions_are_strict_and_nulls_never_match(any_spark):
    accounts_df = accounts(
        any_spark,
        (220, 1.0, None),
        (220, 1.5, 0),
        (50, 1.0, 0),
        (None, 1.0, 0),
        (220, None, 0),
    )
    buys_df = match_buys(create_signal_df(any_spark, 50, 1.5), accounts_df)
    assert_same_rows(buys_df.select("uid", "quantity", "cost"), [(0, 4.0, 200.0)])
    assert_same_rows(opened_positions(buys_df), [(0, "A", 50.0, 4.0, NOON, 0.0, 100)])


def test_zero_price_buys_infinite_quantity(spark):
    buys_df = match_buys(
        create_signal_df(spark, 0, nan), accounts(spark, (10, inf, 0), (0, 1.0, 0))
    )
    assert_same_rows(buys_df.select("uid", "quantity"), [(0, inf)])


def test_same_account_must_meet_both_buy_conditions(any_spark):
    accounts_df = accounts(any_spark, (40, 1.0, 0), (220, 2.0, 0))
    assert (
        unmatched_buys(create_signal_df(any_spark, 50, 1.5), accounts_df).count() == 1
    )


def test_legacy_buys_skip_first_match_and_use_funds_as_unit_cost(spark):
    buys_df = match_buys_legacy(
        create_signal_df(spark, 50, -0.5), accounts(spark, (60, -1, 0), (220, -1, 0))
    )
    assert_same_rows(buys_df.select("uid", "quantity", "cost"), [(1, 4.0, 880.0)])


def test_price_drop_sells_earlier_positions_with_greater_threshold(any_spark):
    positions = [
        create_position_row(1, 0.3),
        create_position_row(None, nan, price=None),
        create_position_row(2, 0.25),
        create_position_row(3, None),
        create_position_row(4, 0.3, seq=100),
        create_position_row(5, 0.3, symbol="a"),
    ]
    sells_df = sell_trades(
        match_sells(
            create_signal_df(any_spark, 9, -0.25),
            create_df(any_spark, POSITIONS_SCHEMA, positions),
        )
    )
    assert_same_rows(
        sells_df.select("uid", "name", "cost"), [(1, "A", 200.0), (0, "A", 0.0)]
    )


def test_legacy_sells_require_negative_price_and_skip_one_duplicate(spark):
    positions_df = create_df(
        spark,
        POSITIONS_SCHEMA,
        [create_position_row(1, 0.0)] * 3 + [create_position_row(2, 0.3)],
    )
    assert match_sells_legacy(create_signal_df(spark, 9, -0.1), positions_df).isEmpty()
    assert_same_rows(
        match_sells_legacy(create_signal_df(spark, -9, 0.1), positions_df).select(
            "uid"
        ),
        [(1,), (1,), (2,)],
    )
