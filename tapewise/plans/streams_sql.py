"""DuckDB SQL for the final output of each streaming job after it has processed the whole feed."""

from tapewise.plans.shared_sql import (
    ACCOUNT_VERSIONS,
    ALL_TRADES,
    FEED,
    FEED_SIGNALS,
    SELLS,
    finite_or_null_sql,
    number_class,
    shared_cursor_signals_sql,
    signals_of,
)

_STRONG_SIGNALS_CTE = (
    "strong AS (FROM signals WHERE filled = 5 AND isfinite(diff) AND abs(diff) > 0.03)"
)

SIGNAL_STREAM_JOB = f"""
WITH {FEED_SIGNALS} SELECT seq, symbol, {finite_or_null_sql("price", "diff")}, {number_class("diff")}, ts FROM signals"""

SIGNAL_STREAM_JOB_SHARED_CURSOR = f"""
WITH {FEED}
SELECT seq, symbol, {finite_or_null_sql("price")}, slot, {finite_or_null_sql("diff")}, {number_class("diff")}, ts
FROM {shared_cursor_signals_sql("feed")}"""

STREAM_DEDUPLICATED_SIGNALS = f"""
WITH {FEED},
kept AS (
    FROM feed WINDOW twins AS (PARTITION BY symbol, ts, price ORDER BY seq)
    QUALIFY (received_at <= lag(received_at) OVER twins + INTERVAL 10 MINUTES) IS NOT TRUE)
SELECT seq, symbol, {finite_or_null_sql("price")}, ts, {finite_or_null_sql("diff")}, {number_class("diff")} FROM {signals_of("kept")}"""

STREAM_SIGNALS_WITH_EXPIRY = f"""
WITH {FEED},
gaps AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER history + INTERVAL 24 HOURS, false) AS expired
    FROM feed WINDOW history AS (PARTITION BY symbol ORDER BY seq)),
lives AS (SELECT *, sum(expired::INT) OVER (PARTITION BY symbol ORDER BY seq) AS life FROM gaps),
compared AS (
    SELECT *, list_reverse(list(price) OVER last_five) AS prices, coalesce(len(prices), 0)::INT AS filled
    FROM lives WINDOW last_five AS (PARTITION BY symbol, life ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
means AS (SELECT *, list_reduce(prices, lambda total, next: total + next) / filled AS mean FROM compared)
SELECT seq, symbol, {finite_or_null_sql("price")}, filled, expired, {finite_or_null_sql("diff")}
FROM (SELECT *, (price - mean) / mean AS diff FROM means)"""

TRADING_STREAM_JOB = f"WITH {FEED_SIGNALS}, {SELLS} {ALL_TRADES}"

STREAM_BUYS_LIVE_SETTINGS = f"""
WITH {FEED_SIGNALS}, {ACCOUNT_VERSIONS}
SELECT seq, uid, symbol, change_id, {finite_or_null_sql("quantity", "cost")}
FROM (SELECT *, floor(funds / price) AS quantity, quantity * price AS cost
      FROM signals JOIN versions
           ON buy < diff AND funds > price AND changed_at <= received_at AND received_at < replaced_at
      WHERE NOT diff < 0)"""

STREAM_SYMBOL_STATE = f"""
WITH {FEED},
latest AS (
    SELECT symbol, count(*) AS line_count, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts,
           list(price ORDER BY seq DESC)[1:5] AS prices
    FROM feed GROUP BY symbol)
SELECT symbol, line_count, last_seq, last_ts,
       list_transform(prices, lambda price: IF(isfinite(price), price, NULL)) AS last_prices, {finite_or_null_sql("next_mean")}
FROM (SELECT *, list_reduce(prices, lambda total, next: total + next) / 5 AS next_mean FROM latest)"""

STREAM_SIGNAL_WINDOWS = f"""
WITH {FEED_SIGNALS}
SELECT symbol, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(back) AS window_start,
       count(*) FILTER (NOT diff < 0) AS buy_signals, count(*) FILTER (diff < 0) AS sell_signals,
       max(diff) FILTER (isfinite(diff)) AS max_diff
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM signals WHERE received_at <= ts + INTERVAL 10 MINUTES)
GROUP BY ALL"""

STREAM_PRICE_BARS = f"""
WITH {FEED}
SELECT symbol, time_bucket(INTERVAL 15 MINUTES, ts) AS bar_start, first(price ORDER BY ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       count(*) AS line_count
FROM feed WHERE isfinite(price) GROUP BY ALL"""

STREAM_SIGNAL_BURSTS = f"""
WITH {FEED_SIGNALS}, {_STRONG_SIGNALS_CTE},
gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY symbol ORDER BY seq) + INTERVAL 30 MINUTES AS starts
    FROM strong),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY seq) AS burst FROM gaps)
SELECT symbol, min(seq) AS first_seq, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) FILTER (diff > 0) AS rises, count(*) FILTER (diff < 0) AS drops, max(abs(diff)) AS peak
FROM numbered GROUP BY symbol, burst"""

STREAM_SIGNAL_REVERSALS = f"""
WITH {FEED_SIGNALS}, {_STRONG_SIGNALS_CTE}
SELECT rise.seq, rise.symbol, rise.price, rise.diff,
       fall.seq AS drop_seq, fall.price AS drop_price, fall.diff AS drop_diff
FROM (FROM strong WHERE diff > 0) rise LEFT JOIN (FROM strong WHERE diff < 0) fall
     ON rise.symbol = fall.symbol AND fall.seq > rise.seq
        AND fall.received_at BETWEEN rise.received_at AND rise.received_at + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY rise.seq ORDER BY fall.seq) = 1"""

STREAM_SILENCE_ALERTS = f"""
WITH {FEED},
gaps AS (
    SELECT symbol, seq AS last_seq, price AS last_price, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY symbol ORDER BY seq) AS resumed_at
    FROM feed)
SELECT * REPLACE ({finite_or_null_sql("last_price")}) FROM gaps
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM feed)) > silent_from + INTERVAL 2 HOURS"""

STREAM_HOLDINGS_UPSERT = """
SELECT uid, symbol, count(*) AS trade_count, coalesce(sum(quantity) FILTER (side = 'buy'), 0) AS bought,
       coalesce(sum(quantity) FILTER (side = 'sell'), 0) AS sold, bought - sold AS net_quantity, max(seq) AS last_seq
FROM trade_log
WHERE uid IS NOT NULL AND symbol IS NOT NULL AND side IN ('buy', 'sell')
      AND isfinite(quantity) AND quantity = floor(quantity)
GROUP BY uid, symbol"""
