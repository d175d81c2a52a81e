"""Common table expressions shared by the DuckDB versions of the queries."""


def finite_or_null_sql(*columns: str) -> str:
    """Build select-list expressions that replace non-finite values with null in each column."""
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )


def number_class(column: str) -> str:
    return f"""CASE WHEN isnan({column}) THEN 'nan' WHEN isfinite({column}) THEN 'finite'
                    WHEN {column} > 0 THEN '+inf' ELSE '-inf' END AS {column}_class"""


def relative_change_sql(mean_column: str) -> str:
    change_expr = f"(price - {mean_column}) / {mean_column}"
    return f"CASE WHEN {change_expr} = price AND NOT isnan(price) THEN 0 ELSE {change_expr} END"


def signals_of(source: str, order: str = "seq", size: int = 5) -> str:
    """Build a subquery that adds ``filled``, ``mean`` and ``diff`` to the ticks in ``source``."""
    sum_expr = " + ".join(
        f"lag(price, {offset}, 0) OVER history" for offset in range(1, size + 1)
    )
    return f"""(
        SELECT *, {relative_change_sql("mean")} AS diff
        FROM (SELECT *, ({sum_expr}) / {size} AS mean, least(row_number() OVER history - 1, {size})::INT AS filled
              FROM {source} WINDOW history AS (PARTITION BY symbol ORDER BY {order})))"""


def shared_cursor_signals_sql(source: str) -> str:
    """Build a subquery that adds ``slot`` and the legacy ``diff`` to the ticks in ``source``."""
    slot_exprs = (
        f"coalesce(last_value(IF(slot = {slot}, price, NULL) IGNORE NULLS) OVER history, 0)"
        for slot in range(5)
    )
    return f"""(
        SELECT *, {relative_change_sql("mean")} AS diff
        FROM (SELECT *, ({" + ".join(slot_exprs)}) / 5 AS mean
              FROM (SELECT *, ((row_number() OVER (ORDER BY seq) - 1) % 5)::INT AS slot FROM {source})
              WINDOW history AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


FEED = r"""
fields AS (
    SELECT *, string_split(value, ',') AS parts,
           regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text,
           regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text,
           TRY_CAST(regexp_extract_all(time_text, '\d+') AS INT[]) AS t,
           TRY_CAST(rpad(split_part(time_text, '.', 2), 6, '0') AS INT) AS micros
    FROM tick_lines),
parsed AS (
    SELECT seq, received_at, value, parts[1] AS symbol,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity')
                THEN coalesce(TRY_CAST(price_text AS DOUBLE), IF(price_text LIKE '-%', '-inf', 'inf')::DOUBLE)
           END AS price,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(\.\d{1,9})?')
                     AND t[1] > 0 AND t[4] < 24 AND t[5] < 60 AND t[6] < 60
                THEN TRY(make_timestamp(t[1], t[2], t[3], t[4], t[5], t[6])) + to_microseconds(micros) END AS ts,
           CASE WHEN value IS NULL THEN 'no_value' WHEN len(parts) < 3 THEN 'too_few_fields'
                WHEN price IS NULL THEN 'bad_price' WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM fields),
feed AS (SELECT seq, received_at, symbol, price, ts FROM parsed WHERE reason IS NULL)"""

ARCHIVE_SIGNALS = f"signals AS {signals_of('ticks')}"
FEED_SIGNALS = f"{FEED}, signals AS {signals_of('feed')}"

BUYS = """
buys AS (
    SELECT signals.*, uid, name, funds, sell, floor(funds / price) AS quantity, quantity * price AS cost
    FROM signals JOIN user_settings ON buy < diff AND funds > price
    WHERE NOT diff < 0)"""

LEGACY_BUYS = """
buys AS (
    SELECT *, floor(funds / price) AS quantity, quantity * funds AS cost
    FROM signals JOIN user_settings ON buy < diff AND funds > price
    WHERE NOT price < 0
    QUALIFY uid > min(uid) OVER (PARTITION BY seq))"""

LOTS = """
lots AS (
    SELECT coalesce(uid, 0) AS uid, name, coalesce(price, 0) AS paid, coalesce(quantity, 0) AS quantity, sell,
           seq AS position_seq
    FROM positions)"""

SELLS = f"""
{BUYS}, {LOTS},
held AS (
    SELECT *, 'stored' AS origin FROM lots
    UNION ALL SELECT uid, symbol, price, quantity, sell, seq, 'opened' FROM buys),
sells AS (
    SELECT signals.*, held.*, paid * quantity AS cost
    FROM signals JOIN held ON name = symbol AND position_seq < seq AND sell > -diff
    WHERE diff < 0)"""

ALL_TRADES = f"""
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'buy' AS side, symbol, {finite_or_null_sql("quantity")}, ts FROM buys
UNION ALL
SELECT seq, uid, name, {finite_or_null_sql("cost")}, 'sell', symbol, {finite_or_null_sql("quantity")}, ts FROM sells"""

ACCOUNT_VERSIONS = """
states AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY uid ORDER BY changed_at, change_id) AS replaced_at
    FROM (SELECT DISTINCT * FROM settings_changes
          UNION ALL BY NAME SELECT *, 'insert' AS op, '-infinity'::TIMESTAMP AS changed_at FROM user_settings)),
versions AS (SELECT * FROM states WHERE op <> 'delete')"""
