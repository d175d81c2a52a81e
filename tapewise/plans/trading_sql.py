"""The trading queries in DuckDB SQL."""

from tapewise.plans.shared_sql import (
    ACCOUNT_VERSIONS,
    ALL_TRADES,
    ARCHIVE_SIGNALS,
    BUYS,
    FEED,
    LEGACY_BUYS,
    LOTS,
    SELLS,
    finite_or_null_sql,
    shared_cursor_signals_sql,
    signals_of,
)


def _legacy_sells(lots_table: str) -> str:
    return f"""
    sells AS (
        SELECT *, paid * quantity AS cost
        FROM signals JOIN {lots_table} ON name = symbol AND position_seq < seq AND sell > -diff
        WHERE price < 0
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY uid, position_seq, paid, quantity) > 1)"""


def _replayed_trades(ticks: str, delta: int) -> str:
    return f"""(
        WITH signals AS {signals_of(ticks)}, {SELLS}
        SELECT seq, symbol, side, uid, {finite_or_null_sql("quantity", "purchase_price")}, {delta} AS delta
        FROM (SELECT seq, symbol, 'buy' AS side, uid, quantity, price AS purchase_price FROM buys
              UNION ALL SELECT seq, symbol, 'sell', uid, quantity, paid FROM sells))"""


TRADE_RESTATEMENT_JOB = f"""
WITH {FEED},
last_prices AS (
    SELECT symbol, ts, price FROM (SELECT *, 0 AS later FROM ticks UNION ALL BY NAME SELECT *, 1 AS later FROM feed)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY later DESC, seq DESC) = 1),
corrected AS (SELECT seq, symbol, last_prices.price, ts FROM ticks JOIN last_prices USING (symbol, ts))
SELECT * EXCLUDE delta, sum(delta)::BIGINT AS delta
FROM ({_replayed_trades("ticks", -1)} UNION ALL {_replayed_trades("corrected", 1)}) replays
GROUP BY seq, symbol, side, uid, quantity, purchase_price HAVING sum(replays.delta) <> 0"""

TRADING_BACKFILL_JOB = f"WITH {ARCHIVE_SIGNALS}, {SELLS} {ALL_TRADES}"

TRADING_BACKFILL_AS_CODED = f"""
WITH signals AS {shared_cursor_signals_sql("ticks")}, {LEGACY_BUYS}, {LOTS},
held AS (FROM lots UNION ALL SELECT uid, symbol, price, quantity, coalesce(sell, 0), seq FROM buys),
{_legacy_sells("held")} {ALL_TRADES}"""

BUY_TRANSACTIONS = f"""
WITH {ARCHIVE_SIGNALS}, {BUYS}
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'buy' AS side, symbol, {finite_or_null_sql("quantity")}, ts FROM buys"""

BUY_TRANSACTIONS_AS_CODED = f"""
WITH {ARCHIVE_SIGNALS}, {LEGACY_BUYS}
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'buy' AS side, symbol, {finite_or_null_sql("quantity")}, ts FROM buys"""

BUY_POSITIONS = f"""
WITH {ARCHIVE_SIGNALS}, {BUYS}
SELECT origin, uid, name, {finite_or_null_sql("price", "quantity")}, ts, {finite_or_null_sql("sell")}, seq
FROM (SELECT 'stored' AS origin, uid, name, price, quantity, ts, sell, seq FROM positions
      UNION ALL SELECT 'opened', uid, symbol, price, quantity, ts, coalesce(sell, 0), seq FROM buys)"""

BUY_UNMATCHED = f"""
WITH {ARCHIVE_SIGNALS}, {BUYS}
SELECT seq, symbol, {finite_or_null_sql("price", "diff")}, ts FROM signals ANTI JOIN buys USING (seq) WHERE NOT diff < 0"""

BUYS_POINT_IN_TIME = f"""
WITH {ARCHIVE_SIGNALS}, {ACCOUNT_VERSIONS}
SELECT seq, uid, symbol, ts, name, change_id, {finite_or_null_sql("quantity", "cost")}
FROM (SELECT *, floor(funds / price) AS quantity, quantity * price AS cost
      FROM signals JOIN versions ON buy < diff AND funds > price AND changed_at <= ts AND ts < replaced_at
      WHERE NOT diff < 0)"""

SELL_TRANSACTIONS = f"""
WITH {ARCHIVE_SIGNALS}, {SELLS}
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'sell' AS side, symbol, {finite_or_null_sql("quantity")}, ts, position_seq
FROM sells WHERE origin = 'stored'"""

SELL_TRANSACTIONS_AS_CODED = f"""
WITH {ARCHIVE_SIGNALS}, {LOTS}, {_legacy_sells("lots")}
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'sell' AS side, symbol, {finite_or_null_sql("quantity")}, ts FROM sells"""

SELL_UNMATCHED = f"""
WITH {ARCHIVE_SIGNALS}, {SELLS}
SELECT seq, symbol, {finite_or_null_sql("price", "diff")}, ts FROM signals ANTI JOIN sells USING (seq) WHERE diff < 0"""


def _exits(exit_condition: str) -> str:
    return f"""
    held AS (SELECT *, row_number() OVER () AS id FROM positions),
    found AS (
        SELECT id, count(*) AS times_sold, min(signals.seq) AS exit_seq
        FROM held JOIN signals ON name = symbol AND held.seq < signals.seq AND {exit_condition}
        GROUP BY id),
    exits AS (
        SELECT uid, name AS symbol, held.seq AS position_seq, held.price, quantity, sell,
               coalesce(times_sold, 0) AS times_sold, exit_seq, ticks.price AS exit_price, ticks.ts AS exit_ts,
               (exit_price - held.price) * quantity AS gain, exit_price * quantity AS proceeds
        FROM held LEFT JOIN found USING (id) LEFT JOIN ticks ON ticks.seq = exit_seq)"""


POSITION_FIRST_EXIT = f"""
WITH {ARCHIVE_SIGNALS}, {_exits("diff < 0 AND sell > -diff")}
SELECT * EXCLUDE (sell, proceeds) REPLACE ({finite_or_null_sql("price", "quantity", "exit_price", "gain")}) FROM exits"""

STOP_LOSS_EXITS = f"""
WITH {ARCHIVE_SIGNALS}, {_exits("isfinite(diff) AND diff < -sell")}
SELECT * EXCLUDE (times_sold, gain) REPLACE ({finite_or_null_sql("price", "quantity", "exit_price", "proceeds")})
FROM exits WHERE isfinite(sell) AND sell > 0"""

TRADE_VOLUME_ESTIMATE = f"""
WITH {ARCHIVE_SIGNALS}, {SELLS}
SELECT 'buy' AS kind, count(*) AS estimate FROM buys
UNION ALL SELECT 'sell_stored', count(*) FROM sells WHERE origin = 'stored'
UNION ALL SELECT 'sell_opened', count(*) FROM sells WHERE origin = 'opened'"""
