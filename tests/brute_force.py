"""Row-by-row reference implementations in plain Python, for results that cannot be expressed in SQL."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from math import floor, isfinite, isnan
from statistics import fmean, pstdev
from types import SimpleNamespace as Record

import numpy as np

from tests.tables import read_records


def group_by(
    rows: Iterable[Record], key: Callable[[Record], Hashable]
) -> dict[Hashable, list[Record]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_finite(number: float | None) -> bool:
    return number is not None and isfinite(number)


def tradable(price: float | None) -> bool:
    return is_finite(price) and price > 0


def is_greater(left: float | None, right: float | None) -> bool:
    """Return ``left > right``, treating NaN as greater than any number and comparisons with null as false."""
    return (
        left is not None
        and right is not None
        and not isnan(right)
        and (isnan(left) or left > right)
    )


def divide(dividend: float, divisor: float) -> float:
    with np.errstate(all="ignore"):
        return float(np.float64(dividend) / divisor)


def signals(data_dir: str) -> list[Record]:
    """Return ticks in seq order, each with its ``previous`` prices (newest first), ``diff`` and ``settled`` flag."""
    ticks = sorted(read_records(data_dir, "ticks"), key=lambda tick: tick.seq)
    recent_prices = defaultdict(list)
    for tick in ticks:
        tick.previous, total = recent_prices[tick.symbol], 0.0
        for price in tick.previous:
            total += price
        change = divide(tick.price - total / 5, total / 5)
        tick.diff = 0.0 if change == tick.price else change
        tick.settled = len(tick.previous) == 5 and isfinite(tick.diff)
        recent_prices[tick.symbol] = [tick.price, *tick.previous[:4]]
    return ticks


def signals_by_symbol(
    data_dir: str, predicate: Callable[[Record], bool] = bool
) -> dict[str, list[Record]]:
    return group_by(filter(predicate, signals(data_dir)), lambda tick: tick.symbol)


def exponential_mean_signals(data_dir: str) -> Iterator[tuple]:
    for symbol, ticks in signals_by_symbol(
        data_dir, lambda tick: tradable(tick.price)
    ).items():
        ema = None
        for tick in ticks:
            yield tick.seq, symbol, tick.price, ema, ema and tick.price / ema
            ema = tick.price if ema is None else ema * 2 / 3 + tick.price / 3


def _simulate_trades(
    account: Record, ticks: list[Record], sells: bool
) -> Iterator[tuple[Record, str, float, float]]:
    cash, position = account.funds, 0.0
    for tick in ticks:
        if (
            not tick.diff < 0
            and is_greater(tick.diff, account.buy)
            and cash > tick.price
        ):
            quantity = float(floor(cash / tick.price))
            cash = cash - quantity * tick.price
            position = position + quantity
            yield tick, "buy", quantity, cash
        elif (
            sells
            and position
            and tick.diff < 0
            and is_greater(account.sell, -tick.diff)
        ):
            cash += position * tick.price
            yield tick, "sell", position, cash
            position = 0.0


def _read_funded_accounts(data_dir: str) -> list[Record]:
    return [
        row
        for row in read_records(data_dir, "user_settings")
        if is_finite(row.funds) and row.buy is not None
    ]


def closed_loop_backtest(data_dir: str) -> Iterator[tuple]:
    ticks_by_symbol = signals_by_symbol(data_dir, lambda tick: tradable(tick.price))
    for account in _read_funded_accounts(data_dir):
        for symbol, ticks in ticks_by_symbol.items():
            for tick, side, quantity, cash in _simulate_trades(
                account, ticks, sells=True
            ):
                yield account.uid, tick.seq, symbol, tick.price, side, quantity, cash


def funds_limited_buys(data_dir: str) -> Iterator[tuple]:
    ticks_by_day = group_by(
        (tick for tick in signals(data_dir) if tradable(tick.price)),
        lambda tick: tick.ts.date(),
    )
    for account in _read_funded_accounts(data_dir):
        for day, ticks in ticks_by_day.items():
            for tick, _, quantity, cash in _simulate_trades(
                account, ticks, sells=False
            ):
                yield account.uid, day, tick.seq, tick.symbol, tick.price, quantity, quantity * tick.price, cash


def fifo_lot_matching(data_dir: str) -> Iterator[tuple]:
    prices = {
        (tick.symbol, tick.seq): tick.price for tick in read_records(data_dir, "ticks")
    }
    trades = [
        trade
        for trade in read_records(data_dir, "trade_log")
        if None not in (trade.uid, trade.symbol) and trade.side in ("buy", "sell")
        if is_finite(trade.cost)
        and tradable(trade.quantity)
        and trade.quantity.is_integer()
    ]
    trade_groups = group_by(
        trades, lambda trade: (trade.seq, trade.side == "buy", trade.uid, trade.symbol)
    )
    open_lots = defaultdict(deque)
    for (seq, is_buy, uid, symbol), rows in sorted(trade_groups.items()):
        lots = open_lots[uid, symbol]
        qty = sum(row.quantity for row in rows)
        price = prices.get((symbol, seq))
        if is_buy:
            lots.append(
                Record(seq=seq, left=qty, unit_cost=sum(row.cost for row in rows) / qty)
            )
        while not is_buy and qty and lots:
            lot, sold = lots[0], min(qty, lots[0].left)
            yield uid, symbol, seq, lot.seq, sold, sold * lot.unit_cost, (
                sold * price if is_finite(price) else None
            )
            qty, lot.left = qty - sold, lot.left - sold
            if not lot.left:
                lots.popleft()


def symbol_threshold_calibration(data_dir: str) -> Iterator[tuple]:
    for symbol, ticks in signals_by_symbol(data_dir, lambda tick: tick.settled).items():
        diffs, iterations = [tick.diff for tick in ticks], 0
        while True:
            mean, stddev = fmean(diffs), pstdev(diffs)
            inliers = [
                value
                for value in diffs
                if not stddev or abs(value - mean) <= 3.5 * stddev
            ]
            if inliers == diffs:
                break
            diffs, iterations = inliers, iterations + 1
        if len(ticks) >= 30:
            yield symbol, len(diffs), len(ticks) - len(
                diffs
            ), iterations, stddev, mean + 3.5 * stddev


def moving_mean_weights_fit(data_dir: str) -> Iterator[tuple]:
    """Fit the weights by least squares on the raw examples, in the 4-dimensional subspace that preserves their sum."""

    def is_training_example(tick: Record) -> bool:
        mean = sum(tick.previous) / 5
        within_tolerance = all(
            abs(price - mean) <= 0.1 * mean for price in (tick.price, *tick.previous)
        )
        return len(tick.previous) == 5 and tradable(mean) and within_tolerance

    uniform_weights = np.full(5, 0.2)
    basis = np.vstack([np.eye(4), -np.ones(4)])
    for symbol, ticks in signals_by_symbol(data_dir, is_training_example).items():
        diffs = np.array(
            [
                (tick.price - np.array(tick.previous)) / fmean(tick.previous)
                for tick in ticks
            ]
        )
        design = np.vstack([diffs @ basis, 0.01 * basis])
        target = np.append(-diffs @ uniform_weights, np.zeros(5))
        weights = uniform_weights + basis @ np.linalg.lstsq(design, target)[0]
        rms_errors = [
            float(np.sqrt(np.mean((diffs @ candidate) ** 2)))
            for candidate in (weights, uniform_weights)
        ]
        if len(ticks) >= 30:
            yield symbol, len(ticks), *weights.tolist(), *rms_errors
