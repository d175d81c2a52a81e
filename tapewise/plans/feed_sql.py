"""DuckDB SQL reference implementations of the feed queries."""

from tapewise.plans.shared_sql import FEED, finite_or_null_sql, number_class, signals_of

TICK_INGEST_JOB = f"""WITH {FEED} SELECT seq, symbol, {finite_or_null_sql("price")}, {number_class("price")}, ts FROM feed"""

TICK_REJECTS = (
    f"WITH {FEED} SELECT seq, value, reason FROM parsed WHERE reason IS NOT NULL"
)

TICK_FEED_STRICT_CHECK = f"""
WITH {FEED},
hourly AS (
    SELECT *, date_trunc('hour', received_at) AS hour_start,
           min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY hour_start) AS first_bad_seq
    FROM parsed)
SELECT hour_start, count(*) AS line_count, count(reason) AS malformed, first_bad_seq,
       count(*) FILTER (first_bad_seq IS NULL OR seq < first_bad_seq) AS lines_before_stop, malformed = 0 AS accepted
FROM hourly GROUP BY hour_start, first_bad_seq"""

TICK_ARCHIVE_MERGE = f"""
WITH {FEED}
SELECT symbol, ts, {finite_or_null_sql("price")}, seq, origin
FROM (SELECT *, 'archive' AS origin FROM ticks UNION ALL BY NAME SELECT *, 'feed' AS origin FROM feed)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC, origin = 'feed' DESC) = 1"""

SIGNAL_INCREMENT_JOB = f"""
WITH {FEED},
runs AS (SELECT *, 0 AS run FROM ticks UNION ALL BY NAME SELECT *, 1 AS run FROM feed)
SELECT seq, symbol, {finite_or_null_sql("price", "diff")}, {number_class("diff")}, ts,
       greatest(filled + 1 - row_number() OVER (PARTITION BY symbol ORDER BY seq), 0)::INT AS carried
FROM {signals_of("runs", order="run, seq")} WHERE run = 1"""

FEED_HEALTH_REPORT = f"""
WITH {FEED},
judged AS (
    SELECT *, epoch_us(received_at) - epoch_us(ts) AS delay,
           seq > min(seq) OVER (PARTITION BY symbol, ts, price) AS repeated,
           ts < max(ts) OVER (PARTITION BY symbol ORDER BY seq) AS disordered
    FROM feed)
SELECT symbol, received_at::DATE AS day, count(*) AS line_count, count(*) FILTER (repeated) AS repeats,
       count(*) FILTER (disordered) AS out_of_order, count(*) FILTER (delay > 600000000) AS late,
       count(*) FILTER (delay < 0) AS ahead, max(delay) AS max_delay_us
FROM judged GROUP BY ALL"""

DELIVERIES = """
deliveries AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY partition_id, record_offset) AS repeated FROM broker_lines)"""

DELIVERED_TICKS = f"""
{DELIVERIES}, tick_lines AS (FROM deliveries), {FEED},
delivered AS (SELECT feed.*, partition_id, record_offset, repeated FROM feed JOIN deliveries USING (seq))"""

BROKER_INGEST_JOB = f"""
WITH {DELIVERED_TICKS}
SELECT partition_id, record_offset, seq, symbol, {finite_or_null_sql("price")}, {number_class("price")}, ts
FROM delivered WHERE NOT repeated"""

BROKER_PARTITION_HEALTH = f"""
WITH {DELIVERIES},
records AS (
    SELECT seq, record_offset - lag(record_offset) OVER by_offset - 1 AS skipped,
           epoch_us(max(received_at) OVER by_offset) - epoch_us(received_at) AS behind
    FROM deliveries WHERE NOT repeated WINDOW by_offset AS (PARTITION BY partition_id ORDER BY record_offset))
SELECT partition_id, received_at::DATE AS day, count(behind) AS records, count(*) FILTER (repeated) AS redeliveries,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets, count(*) FILTER (behind > 0) AS backdated,
       coalesce(max(behind), 0) AS max_backdated_us
FROM deliveries LEFT JOIN records USING (seq) GROUP BY ALL"""

BROKER_REDELIVERY_IMPACT = f"""
WITH {DELIVERED_TICKS},
due AS (SELECT seq, diff AS due_diff FROM {signals_of("(FROM delivered WHERE NOT repeated)")})
SELECT symbol, count(due_diff) AS signals, count(*) FILTER (repeated) AS extra,
       count(*) FILTER (diff <> due_diff) AS changed, count(*) FILTER ((diff < 0) <> (due_diff < 0)) AS flipped
FROM {signals_of("delivered")} LEFT JOIN due USING (seq) GROUP BY symbol HAVING extra > 0"""
