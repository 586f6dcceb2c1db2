"""DuckDB reference queries that give the expected final output of each streaming job in tests."""

from tickframe.operators.duckdb_sql import (
    BARS_CTE,
    SERIES_WINDOW,
    CURATED_CTE,
    METRICS_CTE,
)

STREAM_LATEST_BARS = f"""
WITH {BARS_CTE}
SELECT series_id, trade_date, rate_id, open_price, high_price, low_price, close_price, volume,
    ingest_seq, fetched_at
FROM bars"""

STREAM_CURATE_DAILY = f"WITH {CURATED_CTE} FROM curated"

STREAM_STATUS_BOARD = f"""
WITH {METRICS_CTE},
compared AS (SELECT *, lag(status) OVER s AS previous_status FROM metrics WINDOW {SERIES_WINDOW})
SELECT series_id, trade_date, close_price, volatility_14d_ann, status, previous_status,
    concat(previous_status, '>', status) IN ('GREEN>AMBER', 'GREEN>RED', 'AMBER>RED')
        AS is_escalation
FROM compared WHERE trade_date = newest_date"""

STREAM_LATE_BARS = """
SELECT *, max(trade_date) OVER (PARTITION BY series_id ORDER BY ingest_seq) AS newest_date_seen,
    (newest_date_seen - trade_date)::INT AS days_behind,
    ingest_seq > min(ingest_seq) OVER (PARTITION BY series_id, trade_date) AS is_revision
FROM (SELECT DISTINCT ingest_seq, series_id, trade_date FROM bars_raw)
QUALIFY newest_date_seen > trade_date"""

STREAM_INTRADAY_SNAPSHOTS = """
SELECT series_id, trade_date, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count(DISTINCT ingest_seq) AS snapshot_count, arg_min(close_price, ingest_seq) AS first_price,
    arg_max(close_price, ingest_seq) AS last_price, min(close_price) AS lowest_price,
    max(close_price) AS highest_price
FROM bars_raw JOIN instruments USING (series_id)
JOIN trading_calendar USING (exchange_id, trade_date)
WHERE isfinite(close_price) AND fetched_at >= opens_at AND fetched_at < closes_at GROUP BY ALL"""

STREAM_QUALITY_COUNTS = """
WITH placed AS (
    SELECT *, (epoch_us(timestamp_utc) // 900000000 - unnest([0, 1, 2, 3])) * 900 AS opens
    FROM quality_log)
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end, source_name,
    count(*) AS event_count, count(*) FILTER (disposition = 'PIPELINE_HALTED') AS halt_count
FROM placed GROUP BY ALL"""

STREAM_HALT_INCIDENTS = """
WITH halts AS (
    SELECT *, epoch_us(timestamp_utc) - lag(epoch_us(timestamp_utc)) OVER (
        PARTITION BY source_name, subject_id ORDER BY timestamp_utc) AS pause
    FROM quality_log WHERE disposition = 'PIPELINE_HALTED'),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY source_name, subject_id ORDER BY timestamp_utc) AS incident
    FROM halts)
SELECT source_name, subject_id, min(timestamp_utc) AS started_at,
    max(timestamp_utc) AS last_event_at, count(*) AS event_count,
    count(DISTINCT event_type)::INT AS event_type_count
FROM numbered GROUP BY source_name, subject_id, incident"""
