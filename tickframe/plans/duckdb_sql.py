"""DuckDB reference queries that the tests compare with the output of the batch jobs."""

from tickframe.operators.duckdb_sql import (
    BARS_CTE,
    CURATED_CTE,
    FINITE_PRICES,
    METRICS_CTE,
    finite_or_null,
    status,
)
from tickframe.quality.duckdb_sql import AUDIT_DUPLICATE_DATES, AUDIT_NULL_VALUES
from tickframe.schemas import METRIC_COLUMNS, PRICE_COLUMNS

_QUOTED_BARS_CTE = f"""answers AS (
    SELECT *, [header.field_name FOR header IN headers] AS fields FROM quote_responses),
accepted AS (
    FROM answers WHERE error_text IS NULL AND len(quotes) > 0
        AND list_has_all(fields, ['Open', 'High', 'Low', 'Close', 'Volume'])
    QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1),
elements AS (
    SELECT *, unnest(quotes) AS element, generate_subscripts(quotes, 1)::INT AS row_no
    FROM accepted),
bound AS (
    SELECT series_id, response_id, row_no,
        try_cast(regexp_extract(element.local_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)
            AS trade_date,
        element.cells[list_position(fields, 'Open')] AS open_price,
        element.cells[list_position(fields, 'High')] AS high_price,
        element.cells[list_position(fields, 'Low')] AS low_price,
        element.cells[list_position(fields, 'Close')] AS close_price,
        try_cast(trunc(element.cells[list_position(fields, 'Volume')]) AS BIGINT) AS volume,
        fetched_at
    FROM elements),
quoted_bars AS (
    SELECT * REPLACE ({FINITE_PRICES}) FROM bound
    WHERE make_timestamp(epoch_us(fetched_at))::DATE - trade_date BETWEEN 1 AND 100)"""

INGEST_BARS = f"WITH {_QUOTED_BARS_CTE} SELECT * EXCLUDE (fetched_at) FROM quoted_bars"

ARCHIVE_PAYLOADS = """
SELECT file_id, rate_id, fetched_at, octet_length(payload) AS byte_count, sha256(payload) AS sha256,
    payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY rate_id ORDER BY fetched_at, file_id)
        AS is_changed
FROM rate_files
WHERE error_kind IS NULL AND (http_status BETWEEN 400 AND 599) IS NOT TRUE
    AND payload IS NOT NULL"""

REFRESH_RAW_LOOKBACK = f"""
SELECT trade_date, series_id, rate_id, {FINITE_PRICES}, volume, ingest_seq FROM bars_raw
WHERE series_id IN (SELECT series_id FROM instruments)
    AND trade_date BETWEEN DATE '2025-07-09' AND DATE '2025-10-16'"""

QUALITY_LOG_APPEND = f"""
WITH audits AS (FROM ({AUDIT_NULL_VALUES}) UNION ALL BY NAME FROM ({AUDIT_DUPLICATE_DATES})),
logged AS (
    FROM quality_log UNION ALL BY NAME
    SELECT TIMESTAMPTZ '2025-10-25 00:00:00+00' AS timestamp_utc, * FROM audits)
SELECT timestamp_utc, nullif(source_name, '') AS source_name, nullif(subject_id, '') AS subject_id,
    nullif(event_type, '') AS event_type, nullif(detail, '') AS detail,
    nullif(disposition, '') AS disposition
FROM logged"""

CURATE_DAILY = f"WITH {CURATED_CTE} FROM curated"

_RECENT_CTE = f"""{CURATED_CTE},
recent AS (FROM curated QUALIFY trade_date >= max(trade_date) OVER (PARTITION BY series_id) - 90)"""
_IS_LATEST_BAR = (
    "row_number() OVER (PARTITION BY series_id ORDER BY trade_date DESC) = 1"
)

DASHBOARD_TREND_SERIES = f"""
WITH {_RECENT_CTE}
SELECT series_id, trade_date, close_price, rolling_avg_20d,
    volatility_14d_ann * 100 AS volatility_pct, cash_rate_target,
    15::DOUBLE AS watch_level, 25::DOUBLE AS alert_level
FROM recent"""

DASHBOARD_STATUS_SNAPSHOT = f"""
WITH {CURATED_CTE},
styles (status, rag_label, rag_colour) AS (VALUES
    ('NO_DATA', 'No Data', '#999999'),
    ('RED', 'RED — High market stress', '#E63946'),
    ('AMBER', 'AMBER — Elevated volatility', '#F4A261'),
    ('GREEN', 'GREEN — Normal conditions', '#2A9D8F'))
SELECT series_id, trade_date, close_price, cash_rate_target, volatility_14d_ann,
    rag_label, rag_colour, strftime(trade_date, '%d %b %Y') AS date_text,
    coalesce(format('{{:,.0f}}', round_even(close_price, 0)), 'nan') AS close_text,
    coalesce(printf('%.2f', cash_rate_target), 'nan') || '%' AS rate_text
FROM curated JOIN styles ON status = {status("volatility_14d_ann")} QUALIFY {_IS_LATEST_BAR}"""

DASHBOARD_RATE_MOVE_ALERT = f"""
WITH {_RECENT_CTE},
latest AS (
    SELECT series_id, trade_date, rate_id, cash_rate_target,
        round(rate_mom_change_bps, 6) AS change_bps,
        CASE WHEN rate_mom_change_bps < 0 THEN 'Cut' ELSE 'Hike' END AS direction
    FROM recent WHERE rate_mom_change_bps IS NOT NULL QUALIFY {_IS_LATEST_BAR})
SELECT *,
    concat_ws(' ', rate_id, direction, round_even(abs(change_bps), 0)::BIGINT || 'bps')
        AS alert_text
FROM latest WHERE abs(change_bps) >= 25"""

SERIES_OVERVIEW = f"""
WITH {_RECENT_CTE}
SELECT series_id, count(*) OVER (PARTITION BY series_id) AS curated_rows,
    (SELECT count(*) FROM recent r WHERE r.series_id = c.series_id) AS view_rows,
    trade_date, close_price, rolling_avg_20d, volatility_14d_ann, cash_rate_target,
    {status("volatility_14d_ann")} AS status, alert_text
FROM curated c
LEFT JOIN (SELECT series_id, alert_text FROM ({DASHBOARD_RATE_MOVE_ALERT})) USING (series_id)
QUALIFY {_IS_LATEST_BAR}"""

MERGE_REFETCHED_BARS = f"""
WITH {BARS_CTE}, {_QUOTED_BARS_CTE},
sides AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices
    FROM (SELECT *, 0 AS row_no FROM bars UNION ALL BY NAME FROM quoted_bars)),
winners AS (
    FROM sides QUALIFY row_number() OVER (
        PARTITION BY series_id, trade_date ORDER BY fetched_at DESC, row_no DESC) = 1)
SELECT series_id, trade_date, w.open_price, w.high_price, w.low_price, w.close_price, w.volume,
    w.fetched_at,
    CASE WHEN kept.row_no IS NULL THEN 'INSERTED'
        WHEN w.prices IS DISTINCT FROM kept.prices OR w.volume IS DISTINCT FROM kept.volume
        THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action
FROM winners w LEFT JOIN (FROM sides WHERE row_no = 0) kept USING (series_id, trade_date)"""


def _curated_before_sql(cutoff_date: str) -> str:
    cutoff_filter = f"fetched_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"
    return f"""
    WITH early_bars AS (FROM bars_raw WHERE {cutoff_filter}),
    early_rates AS (FROM rates_raw WHERE {cutoff_filter})
    FROM (WITH bars_raw AS (FROM early_bars), rates_raw AS (FROM early_rates), {CURATED_CTE}
        FROM curated)"""


_ANY_NUMERIC_CHANGED = " OR ".join(
    f"(n.{name} IS NULL) <> (o.{name} IS NULL) OR abs(n.{name} - o.{name}) > 1e-9"
    for name in (*PRICE_COLUMNS, *METRIC_COLUMNS)
)

CURATED_INCREMENTAL_UPSERT = f"""
SELECT n.*, CASE WHEN o.series_id IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS merge_action
FROM ({CURATE_DAILY}) n LEFT JOIN ({_curated_before_sql("2025-10-01")}) o
    ON n.series_id = o.series_id AND n.trade_date = o.trade_date
WHERE o.series_id IS NULL OR n.rate_id IS DISTINCT FROM o.rate_id
    OR n.volume IS DISTINCT FROM o.volume OR {_ANY_NUMERIC_CHANGED}"""

BACKFILL_CURATED_YEAR = f"""
FROM ({CURATE_DAILY}) WHERE year(trade_date) = 2024
UNION ALL FROM ({_curated_before_sql("2025-01-15")}) WHERE year(trade_date) <> 2024"""

RESTART_STAGE_COUNTS = f"""
WITH {_RECENT_CTE},
staged (stage, id, dated) AS (
    SELECT 'raw_bars', series_id, trade_date FROM bars_raw
    UNION ALL SELECT 'raw_rates', rate_id, effective_date FROM rates_raw
    UNION ALL SELECT 'curated', series_id, trade_date FROM curated
    UNION ALL SELECT 'view', series_id, trade_date FROM recent)
SELECT stage, year(dated)::INT AS data_year, count(*) AS row_count, count(DISTINCT id) AS key_count,
    min(dated) AS first_date, max(dated) AS last_date
FROM staged GROUP BY ALL"""

RATE_VERSION_HISTORY = f"""
WITH deliveries AS (
    SELECT DISTINCT * REPLACE ({finite_or_null("cash_rate_target")} AS cash_rate_target) FROM rates_raw),
starts AS (
    SELECT *, row_number() OVER d AS delivery_no,
        count(*) OVER (PARTITION BY rate_id, effective_date) AS total
    FROM deliveries WINDOW d AS (PARTITION BY rate_id, effective_date ORDER BY ingest_seq)
    QUALIFY delivery_no = 1 OR cash_rate_target IS DISTINCT FROM lag(cash_rate_target) OVER d)
SELECT rate_id, effective_date, (row_number() OVER d)::INT AS version_no, cash_rate_target,
    fetched_at AS known_from, lead(fetched_at) OVER d AS known_until,
    coalesce(lead(delivery_no) OVER d, total + 1) - delivery_no AS delivery_count
FROM starts WINDOW d AS (PARTITION BY rate_id, effective_date ORDER BY ingest_seq)"""

ADJUST_FOR_CORPORATE_ACTIONS = f"""
WITH versions AS (
    SELECT DISTINCT * REPLACE ({FINITE_PRICES}), greatest(trade_date, fetched_at::DATE) AS known
    FROM bars_as_quoted),
notices AS (
    SELECT series_id, ex_date, {finite_or_null("dividend")} AS cash,
        CASE WHEN {finite_or_null("split_ratio")} > 0 THEN split_ratio ELSE 1 END AS ratio,
        (SELECT arg_max(close_price, (trade_date, v.ingest_seq)) FROM versions v
            WHERE v.series_id = c.series_id AND known < ex_date AND close_price > 0) AS price
    FROM corporate_actions c WHERE ex_date <= DATE '2025-10-17'
    QUALIFY row_number() OVER (PARTITION BY series_id, ex_date ORDER BY ingest_seq DESC) = 1),
scaled AS (
    SELECT v.*, coalesce(product(ratio), 1) AS volume_factor,
        coalesce(product(if(cash > 0 AND cash < price, 1 - cash / price, 1) / ratio), 1) AS f
    FROM versions v LEFT JOIN notices n ON v.series_id = n.series_id AND known < ex_date
    GROUP BY ALL),
bars_raw AS (
    SELECT series_id, trade_date, open_price * f AS open_price, high_price * f AS high_price,
        low_price * f AS low_price, close_price * f AS close_price,
        volume * volume_factor AS volume, f AS price_factor, volume_factor, ingest_seq,
        first_value(scaled.close_price * f) OVER (
            PARTITION BY series_id, trade_date ORDER BY ingest_seq) AS first_close
    FROM scaled),
{METRICS_CTE}
SELECT series_id, trade_date, open_price, high_price, low_price, close_price, volume, price_factor,
    volume_factor, first_close, volatility_14d_ann
FROM metrics"""


def _scheduled_run_sql(run_date: str) -> str:
    cutoff_filter = f"fetched_at < TIMESTAMPTZ '{run_date} 06:00:00+00'"
    return f"""
    WITH seen_bars AS (
        FROM bars_raw WHERE {cutoff_filter} AND DATE '{run_date}' - trade_date BETWEEN 1 AND 100),
    seen_rates AS (FROM rates_raw WHERE {cutoff_filter}),
    newest AS (
        WITH bars_raw AS (FROM seen_bars), rates_raw AS (FROM seen_rates), {CURATED_CTE}
        SELECT *, count(*) OVER s AS bars, min(trade_date) OVER s AS first_bar_date FROM curated
        WINDOW s AS (PARTITION BY series_id) QUALIFY trade_date = max(trade_date) OVER s),
    sessions AS (
        SELECT exchange_id, max(trade_date) AS expected FROM trading_calendar
        WHERE trade_date < DATE '{run_date}' GROUP BY exchange_id)
    SELECT DATE '{run_date}' AS as_of_date, series_id, coalesce(bars, 0) AS bar_count, first_bar_date,
        trade_date AS last_bar_date, close_price, volatility_14d_ann, cash_rate_target,
        {status("volatility_14d_ann")} AS status,
        CASE WHEN bars IS NULL THEN 'NO_BARS' WHEN expected IS NULL THEN 'NO_CALENDAR'
            WHEN expected > trade_date THEN 'STALE' ELSE 'FRESH' END AS freshness
    FROM instruments LEFT JOIN newest USING (series_id) LEFT JOIN sessions USING (exchange_id)"""


SCHEDULED_REFRESH = " UNION ALL ".join(
    f"FROM ({_scheduled_run_sql(run_date)})"
    for run_date in ("2025-10-01", "2025-10-12", "2025-10-17")
)

ANNOTATED_TREND = f"""
SELECT t.* EXCLUDE (watch_level, alert_level), rag_label, rag_colour, date_text, close_text,
    rate_text, alert_text
FROM ({DASHBOARD_TREND_SERIES}) t
LEFT JOIN ({DASHBOARD_STATUS_SNAPSHOT}) USING (series_id, trade_date)
LEFT JOIN ({DASHBOARD_RATE_MOVE_ALERT}) USING (series_id, trade_date)"""
