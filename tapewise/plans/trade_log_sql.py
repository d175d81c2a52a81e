"""The trade log queries in DuckDB SQL."""

from tapewise.plans.shared_sql import finite_or_null_sql

TRADE_LOG_DEDUP = f"""
SELECT seq, uid, name, {finite_or_null_sql("cost")}, side, symbol, {finite_or_null_sql("quantity")}, ts, copies
FROM (SELECT *, count(*) AS copies FROM trade_log GROUP BY ALL)"""

TRADE_POSITION_RECONCILIATION = f"""
WITH counts AS (
    SELECT uid, symbol, seq, quantity, count(*) FILTER (is_trade) AS trade_rows,
           count(*) FILTER (NOT is_trade) AS position_rows
    FROM (SELECT uid, symbol, seq, quantity, true AS is_trade FROM trade_log WHERE side = 'buy'
          UNION ALL SELECT uid, name, seq, quantity, false FROM positions)
    GROUP BY ALL)
SELECT * REPLACE ({finite_or_null_sql("quantity")}),
       CASE WHEN position_rows = 0 THEN 'missing_position' WHEN trade_rows = 0 THEN 'missing_trade'
            ELSE 'count_mismatch' END AS issue
FROM counts WHERE trade_rows <> position_rows"""

TRADE_COST_AUDIT = f"""
WITH priced AS (
    SELECT trade.seq, uid, trade.symbol, side, quantity, cost, tick.seq AS tick_seq, price AS market_price,
           quantity * price AS market_cost
    FROM trade_log trade ASOF LEFT JOIN (FROM ticks WHERE isfinite(price)) tick
         ON trade.symbol = tick.symbol AND trade.seq >= tick.seq)
SELECT * REPLACE ({finite_or_null_sql("quantity", "cost", "market_cost")}),
       CASE WHEN (isfinite(cost) AND isfinite(market_cost)) IS NOT TRUE THEN 'unknown'
            WHEN cost - market_cost > 0.005 THEN 'over' WHEN cost - market_cost < -0.005 THEN 'under'
            ELSE 'ok' END AS verdict
FROM priced"""


def _side_totals(buy_cost_alias: str, sell_cost_alias: str) -> str:
    return f"""count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells,
               coalesce(sum(cost) FILTER (side = 'buy' AND isfinite(cost)), 0) AS {buy_cost_alias},
               coalesce(sum(cost) FILTER (side = 'sell' AND isfinite(cost)), 0) AS {sell_cost_alias}"""


USER_STATEMENTS = f"""
WITH days AS (
    SELECT uid, ts::DATE AS day, {_side_totals("paid", "received")}
    FROM trade_log WHERE uid IS NOT NULL AND ts IS NOT NULL AND side IN ('buy', 'sell') GROUP BY ALL)
SELECT uid, day, name, user_settings.uid IS NOT NULL AS known, buys, sells, paid, received,
       sum(paid) OVER so_far AS paid_to_date, sum(received) OVER so_far AS received_to_date
FROM days LEFT JOIN user_settings USING (uid) WINDOW so_far AS (PARTITION BY uid ORDER BY day)"""

DAILY_TRADE_SUMMARY = f"""
SELECT ['day_symbol', 'day', 'symbol', 'total'][grouping(day, symbol) + 1] AS grain, day, symbol,
       {_side_totals("buy_cost", "sell_cost")}, count(DISTINCT uid) AS traders
FROM (SELECT *, ts::DATE AS day FROM trade_log WHERE ts IS NOT NULL AND symbol IS NOT NULL AND side IN ('buy', 'sell'))
GROUP BY CUBE (day, symbol) HAVING count(*) > 0"""

OVERSOLD_HOLDINGS = """
WITH balances AS (
    SELECT *, sum(IF(side = 'buy', 1, -1) * quantity::HUGEINT) OVER (PARTITION BY uid, symbol ORDER BY seq) AS balance
    FROM trade_log
    WHERE uid IS NOT NULL AND symbol IS NOT NULL AND side IN ('buy', 'sell')
          AND isfinite(quantity) AND quantity = floor(quantity) AND quantity > 0)
SELECT uid, symbol, min(seq) FILTER (balance < 0) AS first_short_seq, min(balance)::DOUBLE AS lowest_balance,
       arg_max(balance, seq)::DOUBLE AS final_balance, count(*) FILTER (side = 'sell' AND balance < 0) AS short_sells
FROM balances GROUP BY uid, symbol HAVING min(balance) < 0"""

DAILY_PORTFOLIO_VALUES = """
WITH closes AS (
    SELECT symbol, ts::DATE AS since, price AS close FROM ticks WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY symbol, since ORDER BY ts DESC, seq DESC) = 1),
held AS (
    FROM positions JOIN (SELECT DISTINCT ts::DATE AS day FROM ticks) ON ts::DATE <= day
    WHERE uid IS NOT NULL AND name IS NOT NULL AND isfinite(price) AND isfinite(quantity))
SELECT uid, day, count(*) AS position_count, count(*) - count(close) AS unpriced, sum(price * quantity) AS cost_basis,
       coalesce(sum(quantity * close), 0) AS market_value
FROM held ASOF LEFT JOIN closes ON name = symbol AND day >= since
GROUP BY uid, day"""

ACCOUNT_VALUE_AT_RISK = """
WITH closes AS (
    SELECT symbol, date_trunc('hour', ts) AS since, price AS close FROM ticks WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, since ORDER BY ts DESC, seq DESC) = 1),
moves AS (
    SELECT symbol, hour, coalesce(close / lag(close) OVER history - 1, 0) AS move
    FROM (FROM (SELECT DISTINCT symbol FROM closes), (SELECT DISTINCT since AS hour FROM closes))
         ASOF LEFT JOIN (SELECT symbol, since AS hour, close FROM closes) USING (symbol, hour)
    WINDOW history AS (PARTITION BY symbol ORDER BY hour) QUALIFY row_number() OVER history > 1),
held AS (
    SELECT uid, symbol, quantity * close AS worth
    FROM positions JOIN (SELECT symbol, arg_max(close, since) AS close FROM closes GROUP BY symbol) ON name = symbol
    WHERE uid IS NOT NULL AND isfinite(quantity)),
losses AS (
    SELECT uid, count(*) AS position_count, sum(worth) AS market_value, -sum(worth * move) AS loss
    FROM held JOIN moves USING (symbol) GROUP BY uid, hour
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY uid) / 20))
SELECT uid, min(position_count) AS position_count, min(market_value) AS market_value, max(loss) AS worst_loss,
       min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM losses GROUP BY uid"""
