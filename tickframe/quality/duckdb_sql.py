"""DuckDB SQL reference implementations of the quality reports, used to verify results in tests."""

from tickframe.operators.duckdb_sql import BARS_CTE, SERIES_WINDOW, finite_or_null

CLASSIFY_FETCH_FAILURES = """
WITH requests AS (
    SELECT 'page' AS kind, page_id AS id, * EXCLUDE (page_id, html) FROM rate_pages
    UNION ALL SELECT 'file', file_id, * EXCLUDE (file_id, payload) FROM rate_files)
SELECT 'api' AS source_kind, response_id AS fetch_id, fetched_at AS timestamp_utc,
    'quotes' AS source_name, series_id AS subject_id, 'API_ERROR' AS event_type,
    error_text AS detail, 'PIPELINE_HALTED' AS disposition
FROM quote_responses WHERE error_text IS NOT NULL
UNION ALL
SELECT kind, id, fetched_at, 'rates', rate_id,
    CASE WHEN error_kind = 'timeout' THEN 'API_TIMEOUT'
        WHEN kind = 'page' THEN 'SCRAPE_ERROR' ELSE 'HTTP_ERROR' END,
    CASE WHEN error_kind = 'timeout' THEN 'Request to ' || url || ' timed out after 30s'
        ELSE error_text END,
    'PIPELINE_HALTED'
FROM requests WHERE error_kind IS NOT NULL OR http_status BETWEEN 400 AND 599"""

_DELIVERIES = """deliveries AS (
    SELECT 'quotes' AS source_name, series_id AS subject_id, trade_date AS dated,
        close_price AS amount
    FROM bars_raw
    UNION ALL SELECT 'rates', rate_id, effective_date, cash_rate_target FROM rates_raw)"""

AUDIT_NULL_VALUES = f"""
WITH {_DELIVERIES},
counts AS (
    SELECT source_name, subject_id, count(*) - count({finite_or_null("amount")}) AS null_count,
        count(*) AS row_count
    FROM deliveries GROUP BY ALL)
SELECT *, 'NULL_VALUES' AS event_type,
    null_count || CASE source_name WHEN 'quotes' THEN ' null Close values detected'
        ELSE ' null cash_rate_target values after parse' END AS detail,
    'RETAINED_FOR_REVIEW' AS disposition
FROM counts WHERE null_count > 0"""

AUDIT_DUPLICATE_DATES = f"""
WITH {_DELIVERIES},
dates AS (SELECT source_name, subject_id, dated, count(*) AS n FROM deliveries GROUP BY ALL),
counts AS (
    SELECT source_name, subject_id, (sum(n) - count(*))::BIGINT AS surplus_rows,
        count(*) FILTER (n > 1) AS repeated_dates
    FROM dates GROUP BY ALL)
SELECT *, 'DUPLICATE_INDEX' AS event_type,
    surplus_rows || ' duplicate date entries found; keeping last (most recent intraday)' AS detail,
    'DEDUPLICATED_KEEP_LAST' AS disposition
FROM counts WHERE surplus_rows > 0"""

AUDIT_DANGLING_IDS = """
SELECT 'SERIES_NOT_LISTED' AS problem, series_id AS subject_id, count(*) AS affected_rows
FROM bars_raw ANTI JOIN instruments USING (series_id) GROUP BY series_id
UNION ALL SELECT 'RATE_WITHOUT_DECISIONS', rate_id, count(*)
FROM bars_raw ANTI JOIN rates_raw USING (rate_id) WHERE rate_id IS NOT NULL GROUP BY rate_id
UNION ALL SELECT 'SERIES_WITHOUT_BARS', series_id, count(*)
FROM instruments ANTI JOIN bars_raw USING (series_id) GROUP BY series_id
UNION ALL SELECT 'LISTED_RATE_WITHOUT_DECISIONS', rate_id, count(*)
FROM instruments ANTI JOIN rates_raw USING (rate_id) WHERE rate_id IS NOT NULL GROUP BY rate_id
UNION ALL SELECT 'EXCHANGE_WITHOUT_CALENDAR', exchange_id, count(*)
FROM instruments ANTI JOIN trading_calendar USING (exchange_id)
WHERE exchange_id IS NOT NULL GROUP BY exchange_id"""

CHECK_FRESHNESS = """
WITH sessions AS (FROM trading_calendar WHERE trade_date < DATE '2025-10-17'),
dated AS (
    SELECT series_id, exchange_id,
        (SELECT max(trade_date) FROM bars_raw b
            WHERE b.series_id = i.series_id AND trade_date < DATE '2025-10-17') AS last_bar_date,
        (SELECT max(trade_date) FROM sessions c
            WHERE c.exchange_id = i.exchange_id) AS expected_date
    FROM instruments i),
counted AS (
    SELECT *, CASE WHEN last_bar_date IS NOT NULL AND expected_date IS NOT NULL THEN (
        SELECT count(*) FROM sessions c
        WHERE c.exchange_id = d.exchange_id AND trade_date > last_bar_date) END AS sessions_behind
    FROM dated d)
SELECT *, CASE WHEN last_bar_date IS NULL THEN 'NO_BARS'
    WHEN expected_date IS NULL THEN 'NO_CALENDAR'
    WHEN sessions_behind > 0 THEN 'STALE' ELSE 'FRESH' END AS freshness
FROM counted"""

CALENDAR_GAPS = f"""
WITH days AS (SELECT DISTINCT series_id, trade_date, true AS present FROM bars_raw),
spans AS (
    SELECT series_id, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM days GROUP BY ALL),
expected AS (
    SELECT series_id, exchange_id, trade_date, present, count(present) OVER s AS bars_so_far
    FROM spans JOIN instruments USING (series_id) JOIN trading_calendar USING (exchange_id)
    LEFT JOIN days USING (series_id, trade_date)
    WHERE trade_date BETWEEN first_day AND last_day WINDOW {SERIES_WINDOW})
SELECT series_id, exchange_id, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
    count(*) AS missing_sessions
FROM expected WHERE present IS NULL GROUP BY series_id, exchange_id, bars_so_far"""

PROVISIONAL_BARS = f"""
WITH {BARS_CTE}
SELECT series_id, trade_date, close_price, fetched_at, closes_at,
    trade_date = (SELECT max(o.trade_date) FROM bars o WHERE o.series_id = b.series_id)
        AS is_latest_bar
FROM bars b JOIN instruments USING (series_id) JOIN trading_calendar USING (exchange_id, trade_date)
WHERE fetched_at < closes_at"""

DELIVERY_LATENCY_DAILY = """
WITH started AS (
    SELECT exchange_id, series_id, min(trade_date) AS first_day
    FROM bars_raw JOIN instruments USING (series_id) GROUP BY ALL),
waits AS (
    SELECT c.exchange_id, c.trade_date, s.series_id, count(fetched_at) AS deliveries,
        (epoch_us(min(fetched_at) FILTER (fetched_at >= closes_at)) - epoch_us(min(closes_at)))
            / 60e6 AS waited
    FROM trading_calendar c
    LEFT JOIN started s ON s.exchange_id = c.exchange_id AND first_day <= c.trade_date
    LEFT JOIN bars_raw b ON b.series_id = s.series_id AND b.trade_date = c.trade_date
    WHERE c.trade_date < DATE '2025-10-17' GROUP BY ALL)
SELECT exchange_id, trade_date, count(*) FILTER (waited <= 60) AS on_time_bars,
    count(*) FILTER (waited > 60) AS late_bars,
    count(*) FILTER (deliveries > 0 AND waited IS NULL) AS snapshot_only_bars,
    count(series_id) FILTER (deliveries = 0) AS missing_bars, max(waited) AS longest_wait_minutes
FROM waits GROUP BY ALL"""

APPROX_ACTIVE_SERIES = """
WITH delivered AS (
    SELECT exchange_id, series_id, trade_date FROM bars_raw LEFT JOIN instruments USING (series_id))
SELECT d.exchange_id, d.trade_date, count(*) AS raw_rows, count(DISTINCT series_id) AS active_series
FROM (SELECT DISTINCT exchange_id, trade_date FROM delivered) d
JOIN delivered r ON r.exchange_id IS NOT DISTINCT FROM d.exchange_id
    AND r.trade_date BETWEEN d.trade_date - 90 AND d.trade_date
GROUP BY ALL"""

BAR_REVISIONS = f"""
WITH versions AS (
    SELECT series_id, trade_date, list({finite_or_null("close_price")} ORDER BY ingest_seq) AS closes
    FROM (SELECT DISTINCT * FROM bars_raw) GROUP BY ALL)
SELECT series_id, trade_date, len(closes) AS version_count, closes[1] AS first_close,
    closes[-1] AS final_close,
    len([1 FOR i IN range(1, len(closes)) IF closes[i] IS DISTINCT FROM closes[i + 1]])
        AS close_changes,
    10000 * (closes[-1] - closes[1]) / nullif(closes[1], 0) AS revision_bps
FROM versions WHERE len(closes) > 1"""

FROZEN_PRICE_RUNS = f"""
WITH {BARS_CTE},
numbered AS (
    SELECT *, max(trade_date) OVER (PARTITION BY series_id) AS newest_date,
        row_number() OVER s
            - row_number() OVER (PARTITION BY series_id, close_price ORDER BY trade_date) AS island
    FROM bars WINDOW {SERIES_WINDOW})
SELECT series_id, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS bar_count,
    close_price, max(trade_date) = max(newest_date) AS is_ongoing
FROM numbered WHERE close_price IS NOT NULL
GROUP BY series_id, close_price, island HAVING count(*) >= 5"""

PRICE_SPIKES = f"""
WITH {BARS_CTE}
SELECT series_id, trade_date, close_price, lag(close_price) OVER s AS previous_close,
    lead(close_price) OVER s AS next_close,
    close_price / sqrt(previous_close * next_close) AS factor
FROM bars WHERE close_price > 0 WINDOW {SERIES_WINDOW}
QUALIFY close_price >= 5 * previous_close AND close_price >= 5 * next_close
    OR 5 * close_price <= previous_close AND 5 * close_price <= next_close"""

FLAG_IMPLAUSIBLE_BARS = f"""
WITH {BARS_CTE}
SELECT series_id, trade_date, ingest_seq,
    (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) IS TRUE
        AS nonpositive_price,
    (high_price < low_price) IS TRUE AS high_below_low,
    (open_price > high_price OR close_price > high_price
        OR open_price < low_price OR close_price < low_price) IS TRUE AS outside_range,
    (volume < 0) IS TRUE AS negative_volume
FROM bars WHERE nonpositive_price OR high_below_low OR outside_range OR negative_volume"""

QUALITY_LOG_SUMMARY = """
SELECT month_start, source_name, event_type, count(*) AS event_count,
    count(*) FILTER (disposition = 'PIPELINE_HALTED') AS halt_count,
    count(DISTINCT subject_id) AS subject_count, max(timestamp_utc) AS last_event_at
FROM (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(timestamp_utc)))::DATE AS month_start
    FROM quality_log)
GROUP BY ROLLUP (month_start, source_name, event_type) HAVING count(*) > 0"""

APPROX_NOISIEST_SUBJECTS = """
SELECT event_type, subject_id, count(*) AS estimated_events,
    (sum(count(*)) OVER (PARTITION BY event_type))::BIGINT AS total_events
FROM quality_log WHERE subject_id IS NOT NULL GROUP BY event_type, subject_id
QUALIFY estimated_events * 50 >= total_events"""
