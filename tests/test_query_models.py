"""Tests for the output rows of the fitted models and their performance on held-out data."""

from bisect import bisect
from functools import cache
from itertools import pairwise, product
from math import floor, inf, isfinite, log, nan
from statistics import fmean, median
from types import SimpleNamespace as Record

import numpy as np
import pytest

from tapewise.models.logistic import TRAINING_END
from tapewise.models.walk_forward import (
    BUY_CANDIDATES,
    SELL_CANDIDATES,
    tune_thresholds,
)
from tapewise.plans import models
from tapewise.schemas import ACCOUNTS_SCHEMA, POSITIONS_SCHEMA, TICKS_SCHEMA
from tests.brute_force import (
    divide,
    is_greater,
    is_finite,
    group_by,
    signals,
    signals_by_symbol,
    tradable,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import NOON, create_df, timestamp_at_minute, read_records, to_records


@pytest.mark.parametrize("query", [models.next_move_classifier])
def test_next_move_log_loss_is_no_worse_than_frequency_baseline(outcome):
    examples = [
        Record(
            **vars(tick),
            rose=next_tick.price > tick.price,
            higher=sum(p > tick.price for p in tick.previous)
        )
        for ticks in signals_by_symbol(outcome.data_dir).values()
        for tick, next_tick in pairwise(ticks)
        if len(tick.previous) == 5
        and all(map(tradable, [next_tick.price, tick.price, *tick.previous]))
    ]
    train_groups = group_by(
        (row for row in examples if row.ts < TRAINING_END), lambda row: row.higher
    )
    held_out = [row for row in examples if row.ts >= TRAINING_END]
    assert_same_rows(
        outcome.table.drop("p_rise"),
        [(row.seq, row.symbol, row.rose) for row in held_out],
    )
    p_rise = dict(collect_rows(outcome.table.select(["seq", "p_rise"])))
    assert all(0 < probability < 1 for probability in p_rise.values())

    def log_loss(predict_proba) -> float:
        return fmean(
            -log(predict_proba(row) if row.rose else 1 - predict_proba(row))
            for row in held_out
        )

    if len(held_out) >= 1000:
        rates = {
            higher: (sum(row.rose for row in rows) + 1) / (len(rows) + 2)
            for higher, rows in train_groups.items()
        }
        assert (
            log_loss(lambda row: p_rise[row.seq])
            <= log_loss(lambda row: rates[row.higher]) + 0.002
        )


@pytest.mark.parametrize("query", [models.bad_print_classifier])
def test_bad_print_auc_is_no_worse_than_price_change_baseline(outcome):
    reviews = [
        row
        for row in read_records(outcome.data_dir, "tick_reviews")
        if row.bad is not None
    ]
    labels = {
        seq: any(row.bad for row in rows)
        for seq, rows in group_by(reviews, lambda row: row.seq).items()
    }
    held_out = [tick for tick in signals(outcome.data_dir) if tick.ts >= TRAINING_END]
    assert_same_rows(
        outcome.table.drop("score"),
        [(tick.seq, tick.symbol, labels.get(tick.seq)) for tick in held_out],
    )
    scores = dict(collect_rows(outcome.table.select(["seq", "score"])))
    assert all(0 <= score <= 1 for score in scores.values())
    ticks_by_label = group_by(held_out, lambda tick: labels.get(tick.seq))

    def roc_auc(score_fn) -> float:
        positive_scores, negative_scores = (
            [score_fn(tick) for tick in ticks_by_label[label]]
            for label in (True, False)
        )
        return fmean(
            (pos > neg) + (pos == neg) / 2
            for pos, neg in product(positive_scores, negative_scores)
        )

    def abs_relative_change(tick: Record) -> float:
        change = (
            abs(divide(tick.price - tick.previous[0], tick.previous[0]))
            if tick.previous
            else 0.0
        )
        return change if isfinite(change) else inf

    if min(len(ticks_by_label[True]), len(ticks_by_label[False])) >= 30:
        assert (
            roc_auc(lambda tick: scores[tick.seq])
            >= roc_auc(abs_relative_change) - 0.01
        )


@pytest.mark.parametrize("query", [models.symbol_behaviour_clusters])
def test_symbol_clusters_have_near_optimal_inertia(outcome):
    features = []
    for symbol, ticks in signals_by_symbol(
        outcome.data_dir, lambda tick: tradable(tick.price)
    ).items():
        prices = [tick.price for tick in ticks]
        if len(prices) >= 30:
            features.append(
                (
                    symbol,
                    len(prices),
                    median(prices),
                    median(abs(b - a) / a for a, b in pairwise(prices)),
                )
            )
    assert_same_rows(outcome.table.drop("cluster_id"), features)
    if not features:
        return

    points = np.log(
        [[row.level, row.jumpiness + 0.001] for row in to_records(outcome.table)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in np.unique(labels)
            ]
        )

    def kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(3, size=len(points))
        for _ in range(20):
            labels = squared_distances(labels).argmin(axis=0)
        return squared_distances(labels).min(axis=0).sum()

    cluster_ids = outcome.table["cluster_id"].to_numpy()
    assert set(cluster_ids) == {0, 1, 2}
    assert (squared_distances(cluster_ids).argmin(axis=0) == cluster_ids).all()
    assert squared_distances(cluster_ids).min(axis=0).sum() <= 1.02 * min(
        map(kmeans_inertia, range(200))
    )


@pytest.mark.parametrize("query", [models.walk_forward_threshold_tuning])
def test_tuned_thresholds_maximize_earnings_on_prior_days(outcome):
    ticks = signals(outcome.data_dir)
    start_seq_by_day = {}
    for end in range(5, len(ticks) + 1):
        confirmed_day = min(tick.ts.date() for tick in ticks[end - 5 : end])
        if all(confirmed_day > day for day in start_seq_by_day):
            start_seq_by_day[confirmed_day] = ticks[end - 1].seq
    days = list(start_seq_by_day)
    day_boundaries = list(start_seq_by_day.values())[1:]
    sessions = group_by(
        (t for t in ticks if tradable(t.price)),
        lambda t: (t.symbol, bisect(day_boundaries, t.seq)),
    )
    accounts = read_records(outcome.data_dir, "user_settings")
    accounts = {
        row.uid: row
        for row in accounts
        if tradable(row.funds) and is_greater(nan, row.buy)
    }
    assert_same_rows(outcome.table.select(["uid", "day"]), product(accounts, days[1:]))

    @cache
    def get_exit_price(symbol: str, seq: int, sell: float | None) -> float | None:
        later_ticks = [
            tick
            for tick in sessions[symbol, bisect(day_boundaries, seq)]
            if tick.seq > seq
        ]
        return (
            next(
                (t for t in later_ticks if t.diff < 0 and is_greater(sell, -t.diff)),
                later_ticks[-1],
            ).price
            if later_ticks
            else None
        )

    buy_signals = (
        tick
        for tick in ticks
        if tick.settled and tradable(tick.price) and tick.diff >= 0
    )
    buy_signals = group_by(buy_signals, lambda tick: bisect(day_boundaries, tick.seq))
    positions = (
        row
        for row in read_records(outcome.data_dir, "positions")
        if is_finite(row.price) and is_finite(row.quantity)
    )
    positions = group_by(
        positions, lambda row: (row.uid, bisect(day_boundaries, row.seq))
    )

    @cache
    def get_lots(uid: int, day: int, buy: float) -> list[tuple]:
        funds = accounts[uid].funds
        matched_signals = (
            tick for tick in buy_signals[day] if tick.diff > buy and tick.price < funds
        )
        new_lots = [
            (tick.symbol, tick.seq, tick.price, floor(funds / tick.price))
            for tick in matched_signals
        ]
        return new_lots + [
            (row.name, row.seq, row.price, row.quantity) for row in positions[uid, day]
        ]

    def compute_earnings(uid: int, day: int, buy: float, sell: float | None) -> float:
        return sum(
            ((get_exit_price(*lot_key, sell) or price) - price) * quantity
            for *lot_key, price, quantity in get_lots(uid, day, buy)
        )

    for uid, rows in group_by(to_records(outcome.table), lambda row: row.uid).items():
        account_thresholds = accounts[uid].buy, accounts[uid].sell
        candidates = account_thresholds, *product(BUY_CANDIDATES, SELL_CANDIDATES)
        daily_earnings = {
            repr(pair): [compute_earnings(uid, day, *pair) for day in range(len(days))]
            for pair in candidates
        }
        for row in rows:
            assert (row.past_days, repr((row.own_buy, row.own_sell))) == (
                days.index(row.day),
                repr(account_thresholds),
            )
            tuned_earnings = daily_earnings[repr((row.buy, row.sell))]
            best_total = max(
                sum(earnings[: row.past_days]) for earnings in daily_earnings.values()
            )
            assert [
                row.past_earnings,
                sum(tuned_earnings[: row.past_days]),
            ] == pytest.approx([best_total, best_total], abs=1e-6)
            expected = (
                tuned_earnings[row.past_days],
                daily_earnings[repr(account_thresholds)][row.past_days],
            )
            assert (row.earnings, row.own_earnings) == pytest.approx(expected, abs=1e-6)


def test_late_arriving_tick_does_not_change_earlier_tuning_results(spark):
    prices = [10, 10, 10, 10, 10, 11, 12] + [10, 10, 10, 10, 10, 12, 11] * 3
    ticks = [
        (seq, "A", float(price), timestamp_at_minute(seq // 7 * 1440))
        for seq, price in enumerate(prices)
    ]
    accounts_df = create_df(spark, ACCOUNTS_SCHEMA, [(1, "one", 100.0, 0.5, None)])
    positions_df = create_df(spark, POSITIONS_SCHEMA, [])
    baseline_df, with_late_tick_df = (
        tune_thresholds(
            create_df(spark, TICKS_SCHEMA, rows), accounts_df, positions_df
        ).select("day", "buy", "sell", "past_earnings")
        for rows in (ticks, [*ticks, (99, "A", 500.0, NOON)])
    )
    assert baseline_df.count() == 3
    assert_same_rows(with_late_tick_df, baseline_df)
