"""The signal queries in DuckDB SQL."""

from tapewise.plans.shared_sql import (
    ARCHIVE_SIGNALS,
    finite_or_null_sql,
    number_class,
    shared_cursor_signals_sql,
    signals_of,
)

TICK_MOVING_MEAN = f"""
WITH {ARCHIVE_SIGNALS}
SELECT seq, symbol, {finite_or_null_sql("price", "mean5")}, filled FROM (SELECT *, mean AS mean5 FROM signals)"""

TICK_SIGNALS = f"""
WITH {ARCHIVE_SIGNALS}
SELECT seq, symbol, {finite_or_null_sql("price")}, ts, {finite_or_null_sql("diff")}, {number_class("diff")}, IF(diff < 0, 'sell', 'buy') AS side
FROM signals"""

SHARED_CURSOR_SIGNALS = f"""
SELECT seq, symbol, {finite_or_null_sql("price")}, slot, {finite_or_null_sql("diff")}, {number_class("diff")}, ts
FROM {shared_cursor_signals_sql("ticks")}"""

SIGNALS_EVENT_TIME = f"""
WITH {ARCHIVE_SIGNALS},
kept AS (
    SELECT seq, symbol, ts, price, diff AS arrival_diff FROM signals
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))
SELECT seq, symbol, ts, {finite_or_null_sql("price", "diff", "arrival_diff")}, (diff < 0) <> (arrival_diff < 0) AS side_changed
FROM {signals_of("kept", order="ts")}"""

SIGNALS_DESPIKED = f"""
WITH compared AS (
    SELECT *, list_sort(list(price) OVER last_five) AS earlier
    FROM ticks WHERE isfinite(price)
    WINDOW last_five AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
calm AS (FROM compared WHERE (len(earlier) = 5 AND abs(price - earlier[3]) > 0.2 * abs(earlier[3])) IS NOT TRUE)
SELECT seq, symbol, {finite_or_null_sql("price")}, diff IS NULL AS spike, {finite_or_null_sql("diff")}
FROM ticks LEFT JOIN (SELECT seq, diff FROM {signals_of("calm")}) USING (seq)"""

SIGNAL_SIDE_COUNTS = f"""
WITH {ARCHIVE_SIGNALS}
SELECT symbol, ts::DATE AS day, count(*) FILTER (NOT diff < 0) AS buy_signals,
       count(*) FILTER (diff < 0) AS sell_signals, count(*) FILTER (price < 0) AS coded_sell_signals,
       count(*) FILTER ((diff < 0) <> (price < 0)) AS disagreements, count(*) FILTER (NOT isfinite(diff)) AS non_finite
FROM signals GROUP BY ALL"""

SHARED_CURSOR_DRIFT = f"""
WITH {ARCHIVE_SIGNALS},
compared AS (
    SELECT signals.symbol, (signals.diff < 0) <> (legacy.diff < 0) AS flipped,
           signals.diff > 0.03 AND NOT isnan(signals.diff) AS rises,
           legacy.diff > 0.03 AND NOT isnan(legacy.diff) AS legacy_rises
    FROM signals JOIN {shared_cursor_signals_sql("ticks")} legacy USING (seq))
SELECT symbol, count(*) AS tick_count, count(*) FILTER (flipped) AS side_flips,
       count(*) FILTER (legacy_rises AND NOT rises) AS false_rises,
       count(*) FILTER (rises AND NOT legacy_rises) AS missed_rises
FROM compared GROUP BY ALL"""

_CHANGES_PER_WINDOW = " UNION ALL ".join(
    f"""SELECT symbol, {size} AS n_prices, IF(filled = {size} AND isfinite(diff), diff, NULL) AS change
        FROM {signals_of("ticks", size=size)}"""
    for size in (3, 5, 10, 20)
)

SIGNAL_WINDOW_SWEEP = f"""
SELECT symbol, n_prices, count(change) AS usable, count(*) FILTER (change > 0.03) AS rises,
       count(*) FILTER (change < -0.03) AS drops, avg(abs(change)) AS mean_abs_diff
FROM ({_CHANGES_PER_WINDOW}) GROUP BY ALL"""

SIGNAL_FORWARD_RETURNS = f"""
WITH {ARCHIVE_SIGNALS},
paired AS (
    SELECT *, lead(price, horizon) OVER (PARTITION BY symbol, horizon ORDER BY seq) AS later
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM signals))
SELECT horizon, len(list_filter([-0.03, -0.005, 0, 0.005, 0.03], lambda edge: edge <= diff))::INT AS band,
       count(*) AS cases, count(*) FILTER (later > price) AS gains,
       avg(later / price - 1) AS mean_return, median(later / price - 1) AS median_return
FROM paired
WHERE filled = 5 AND isfinite(diff) AND isfinite(price) AND price > 0 AND isfinite(later) AND later > 0
GROUP BY horizon, band"""

TOP_MOVERS_DAILY = f"""
WITH {ARCHIVE_SIGNALS},
sharpest AS (
    SELECT *, ts::DATE AS day, IF(diff > 0, 'up', 'down') AS direction
    FROM signals WHERE filled = 5 AND isfinite(diff) AND diff <> 0
    QUALIFY row_number() OVER (PARTITION BY day, direction, symbol ORDER BY abs(diff) DESC, seq) = 1)
SELECT day, direction, (row_number() OVER (PARTITION BY day, direction ORDER BY abs(diff) DESC, seq))::INT AS place,
       symbol, seq, {finite_or_null_sql("price")}, diff
FROM sharpest QUALIFY place <= 10"""

SIGNAL_RUNS = f"""
WITH {ARCHIVE_SIGNALS},
sided AS (
    SELECT *, IF(diff < 0, 'sell', 'buy') AS side,
           row_number() OVER (PARTITION BY symbol ORDER BY seq)
           - row_number() OVER (PARTITION BY symbol, side ORDER BY seq) AS run
    FROM signals),
runs AS (
    SELECT symbol, side, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS tick_count,
           arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price
    FROM sided GROUP BY symbol, side, run)
SELECT * REPLACE ({finite_or_null_sql("first_price", "last_price")}) FROM runs"""
