"""Tests that sketch-based approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tapewise.plans import feed, signals, trade_log
from tapewise.plans.shared_sql import FEED
from tests.brute_force import group_by, signals_by_symbol
from tests.compare import collect_rows, run_sql
from tests.tables import read_records, to_records


@pytest.mark.parametrize("query", [signals.diff_quantiles_approx])
def test_approx_percentiles_are_within_rank_error(outcome):
    settled_by_symbol = signals_by_symbol(outcome.data_dir, lambda tick: tick.settled)
    assert sorted(outcome.table["symbol"].to_pylist()) == sorted(settled_by_symbol)
    for row in to_records(outcome.table):
        values = sorted(tick.diff for tick in settled_by_symbol[row.symbol])
        assert row.n == len(values)
        assert row.p01 <= row.p50 <= row.p99
        for quantile, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.002) * row.n + 1
            assert bisect_right(values, value) >= (quantile - 0.002) * row.n - 1


@pytest.mark.parametrize("query", [feed.hot_symbols_approx])
def test_hot_symbols_include_frequent_and_exclude_rare_symbols(outcome):
    exact_counts_sql = f"""WITH {FEED}
        SELECT received_at::DATE AS day, symbol, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM feed GROUP BY day, symbol"""
    reported = {(row.day, row.symbol): row for row in to_records(outcome.table)}
    assert len(reported) == len(outcome.table)
    for day, symbol, count, total in collect_rows(
        run_sql(exact_counts_sql, outcome.data_dir)
    ):
        if row := reported.pop((day, symbol), None):
            assert row.day_lines == total
            assert count >= 0.0025 * total
            assert abs(row.estimate - count) <= 0.001 * total
        else:
            assert count < 0.005 * total
    assert not reported


@pytest.mark.parametrize("query", [trade_log.distinct_traders_approx])
def test_distinct_trader_estimates_are_close_to_exact_counts(outcome):
    trades = [
        row
        for row in read_records(outcome.data_dir, "trade_log")
        if None not in (row.uid, row.symbol, row.ts)
    ]
    trades_by_symbol_day = group_by(
        trades, lambda trade: (trade.symbol, trade.ts.date())
    )
    trades_by_symbol = group_by(trades, lambda trade: trade.symbol)
    assert sorted(collect_rows(outcome.table.select(["symbol", "day"]))) == sorted(
        trades_by_symbol_day
    )
    for row in to_records(outcome.table):
        daily_trades = trades_by_symbol_day[row.symbol, row.day]
        trades_to_date = [
            trade
            for trade in trades_by_symbol[row.symbol]
            if trade.ts.date() <= row.day
        ]
        assert row.trade_count == len(daily_trades)
        for estimate, period_trades in (
            (row.traders, daily_trades),
            (row.traders_to_date, trades_to_date),
        ):
            assert estimate == pytest.approx(
                len({trade.uid for trade in period_trades}), rel=0.05
            )
