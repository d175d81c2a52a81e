"""DuckDB SQL reference implementations of the account queries."""

from tapewise.plans.shared_sql import (
    ACCOUNT_VERSIONS,
    ARCHIVE_SIGNALS,
    BUYS,
    LEGACY_BUYS,
    finite_or_null_sql,
    shared_cursor_signals_sql,
)

SETTINGS_UPSERT = f"""
WITH {ACCOUNT_VERSIONS}
SELECT uid, name, {finite_or_null_sql("funds", "buy", "sell")}, change_id FROM versions WHERE replaced_at = 'infinity'"""

SETTINGS_VALIDATION = """
WITH checks AS (
    SELECT uid, buy IS NULL AS never_buys,
           funds IS NULL OR isfinite(funds) AND funds <= 0 AS no_funds,
           isfinite(buy) AND buy <= 0 AS buys_on_any_rise,
           isfinite(buy) AND buy >= 1 OR isfinite(sell) AND sell >= 1 AS percent_like,
           sell IS NULL OR isfinite(sell) AND sell <= 0 AS never_sells,
           NOT isfinite(funds) OR NOT isfinite(buy) OR NOT isfinite(sell) AS not_finite,
           name IS NULL OR regexp_full_match(name, ' *') AS blank_name,
           NOT blank_name AND count(*) OVER (PARTITION BY name) > 1 AS shared_name
    FROM user_settings)
SELECT uid, issue FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE uid) INTO NAME issue VALUE applies) WHERE applies"""

BUY_THRESHOLD_SWEEP = f"""
WITH {ARCHIVE_SIGNALS},
thresholds AS (SELECT buy AS threshold, count(*) AS accounts FROM user_settings WHERE isfinite(buy) GROUP BY buy)
SELECT threshold, accounts, count(seq) AS signals, count(*) FILTER (filled < 5) AS warmup_signals,
       count(DISTINCT symbol) AS symbols
FROM thresholds LEFT JOIN (FROM signals WHERE NOT diff < 0) ON diff > threshold
GROUP BY threshold, accounts"""

SIGNAL_FANOUT = f"""
WITH {ARCHIVE_SIGNALS}, {BUYS}
SELECT * REPLACE ({finite_or_null_sql("price", "total_quantity", "total_cost")})
FROM (SELECT seq, symbol, price, count(*) AS buyers,
             coalesce(sum(quantity) FILTER (isfinite(cost)), 0) AS total_quantity,
             coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS total_cost
      FROM buys GROUP BY ALL)"""

USER_BUY_EXPOSURE = f"""
WITH {ARCHIVE_SIGNALS}, {BUYS},
spending AS (SELECT *, sum(cost) FILTER (isfinite(cost)) OVER (PARTITION BY uid ORDER BY seq) AS spent FROM buys)
SELECT uid, count(seq) AS buys, count(DISTINCT symbol) AS symbols, count(*) FILTER (filled < 5) AS warmup_buys,
       coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS total_cost,
       min(seq) FILTER (spent > spending.funds) AS overspent_seq
FROM user_settings LEFT JOIN spending USING (uid) GROUP BY uid"""

LEGACY_BUY_GAPS = f"""
WITH due AS (WITH {ARCHIVE_SIGNALS}, {BUYS} SELECT uid, seq, cost, true AS is_due FROM buys),
booked AS (WITH signals AS {shared_cursor_signals_sql("ticks")}, {LEGACY_BUYS} SELECT uid, seq, cost, false FROM buys),
compared AS (SELECT *, count(*) OVER (PARTITION BY uid, seq) = 1 AS alone FROM (FROM due UNION ALL FROM booked))
SELECT uid, count(*) FILTER (is_due) AS due_buys, count(*) FILTER (alone AND is_due) AS missed,
       count(*) FILTER (alone AND NOT is_due) AS unwanted,
       coalesce(sum(cost) FILTER (is_due AND isfinite(cost)), 0) AS due_cost,
       coalesce(sum(cost) FILTER (NOT is_due AND isfinite(cost)), 0) AS booked_cost
FROM compared GROUP BY uid"""
