"""Tests that every exact query matches its reference SQL or brute-force implementation."""

import pytest

from tapewise.plans import (
    accounts_sql,
    customers_sql,
    feed_sql,
    models,
    signals,
    signals_sql,
    streams_sql,
    trade_log,
    trade_log_sql,
    trading,
    trading_sql,
)
from tapewise.plans.catalog import QUERIES
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows

REFERENCE_SQL = {
    QUERIES[name.lower()]: sql
    for module in (
        signals_sql,
        feed_sql,
        trading_sql,
        accounts_sql,
        trade_log_sql,
        customers_sql,
        streams_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}

REFERENCE_IMPLEMENTATIONS = {
    signals.exponential_mean_signals: brute_force.exponential_mean_signals,
    trading.closed_loop_backtest: brute_force.closed_loop_backtest,
    trading.funds_limited_buys: brute_force.funds_limited_buys,
    trade_log.fifo_lot_matching: brute_force.fifo_lot_matching,
    models.symbol_threshold_calibration: brute_force.symbol_threshold_calibration,
    models.moving_mean_weights_fit: brute_force.moving_mean_weights_fit,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(query, outcome):
    assert_matches_sql(outcome.table, REFERENCE_SQL[query], outcome.data_dir)


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(query, outcome):
    assert_same_rows(outcome.table, REFERENCE_IMPLEMENTATIONS[query](outcome.data_dir))
