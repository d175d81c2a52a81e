"""Tests that balances are exact at any magnitude and computed independently for each holding."""

from tapewise.operators.holdings import fifo_matches
from tapewise.reports.trades import short_holdings
from tapewise.schemas import TRADES_SCHEMA
from tests.compare import assert_same_rows
from tests.tables import NOON, create_df

QUANTITY_DELTAS = {
    1: [2.0**53, -(2.0**53), -1.0],
    2: [1e37, 1.0, -1e37, -2.0],
    3: [2.0**70, -(2.0**69), -(2.0**69)],
    4: [1e300, -3e300],
}


def trades(spark):
    """Create trades from QUANTITY_DELTAS, each with a cost of 1. Negative deltas are sells."""
    delta_rows = (
        (uid, seq, delta)
        for uid, deltas in QUANTITY_DELTAS.items()
        for seq, delta in enumerate(deltas)
    )
    rows = [
        (uid, "", 1.0, "buy" if delta > 0 else "sell", "A", abs(delta), NOON, seq)
        for uid, seq, delta in delta_rows
    ]
    return create_df(spark, TRADES_SCHEMA, rows)


def test_detects_single_unit_short_position_among_large_trades(any_spark):
    short_holdings_df = short_holdings(trades(any_spark)).select(
        "uid", "first_short_seq", "final_balance"
    )
    assert_same_rows(short_holdings_df, [(1, 2, -1.0), (2, 3, -1.0), (4, 1, -2e300)])


def test_fifo_matches_single_unit_to_its_lot_among_large_trades(any_spark):
    matches_df = fifo_matches(trades(any_spark)).drop("symbol")
    expected = [
        (1, 1, 0, 2.0**53, 1.0),
        (2, 2, 0, 1e37, 1.0),
        (2, 3, 1, 1.0, 1.0),
        (4, 1, 0, 1e300, 1.0),
    ]
    assert_same_rows(
        matches_df, expected + [(3, seq, 0, 2.0**69, 0.5) for seq in (1, 2)]
    )
