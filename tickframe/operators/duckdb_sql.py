"""The shared steps in DuckDB's SQL, as common table expressions.

Each package's ``duckdb_sql`` module states its queries a second time, plainly and without regard
for scale, over views named like the landed tables. The tests compare the two.
"""


def finite_or_null(value: str) -> str:
    """``value``, or null where it is NaN or infinite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def status(volatility: str) -> str:
    """The status for a volatility."""
    return f"""CASE WHEN {volatility} IS NULL THEN 'NO_DATA' WHEN {volatility} >= 0.25 THEN 'RED'
        WHEN {volatility} >= 0.15 THEN 'AMBER' ELSE 'GREEN' END"""


def log_return(close: str, previous: str) -> str:
    """The log of a price ratio that is finite and positive."""
    ratio = f"({close} / nullif({previous}, 0))"
    return f"CASE WHEN isfinite({ratio}) AND {ratio} > 0 THEN ln({ratio}) END"


FINITE_PRICES = ", ".join(
    f"{finite_or_null(price)} AS {price}"
    for price in ("open_price", "high_price", "low_price", "close_price")
)

BARS_CTE = f"""bars AS (
    SELECT * REPLACE ({FINITE_PRICES}) FROM bars_raw
    QUALIFY row_number() OVER (PARTITION BY series_id, trade_date ORDER BY ingest_seq DESC) = 1)"""

RATES_CTE = f"""rates AS (
    SELECT * REPLACE ({finite_or_null("cash_rate_target")} AS cash_rate_target) FROM rates_raw
    QUALIFY row_number() OVER (
        PARTITION BY rate_id, effective_date ORDER BY ingest_seq DESC) = 1)"""

SERIES_WINDOW = "s AS (PARTITION BY series_id ORDER BY trade_date)"

METRICS_CTE = f"""{BARS_CTE},
returns AS (
    SELECT *, row_number() OVER s AS bar_no,
        max(trade_date) OVER (PARTITION BY series_id) AS newest_date,
        {log_return("close_price", "lag(close_price) OVER s")} AS log_return
    FROM bars WINDOW {SERIES_WINDOW}),
rolled AS (
    SELECT *,
        CASE WHEN count(close_price) OVER (s ROWS 19 PRECEDING) >= 10
            THEN avg(close_price) OVER (s ROWS 19 PRECEDING) END AS rolling_avg_20d,
        CASE WHEN count(log_return) OVER (s ROWS 13 PRECEDING) >= 7
            THEN sqrt(252) * stddev_samp(log_return) OVER (s ROWS 13 PRECEDING)
            END AS volatility_14d_ann
    FROM returns WINDOW {SERIES_WINDOW}),
metrics AS (
    SELECT *, {status("volatility_14d_ann")} AS status,
        CASE WHEN abs(close_price - rolling_avg_20d) <= 1e-9 * abs(rolling_avg_20d) THEN 'FLAT'
            WHEN close_price > rolling_avg_20d THEN 'UP'
            WHEN close_price < rolling_avg_20d THEN 'DOWN' END AS direction
    FROM rolled)"""

RATE_MONTHS_CTE = f"""{RATES_CTE},
spine AS (
    SELECT rate_id, last_day(unnest(generate_series(
        date_trunc('month', min(effective_date)), date_trunc('month', max(effective_date)),
        INTERVAL 1 MONTH))) AS month_end
    FROM rates GROUP BY rate_id),
levels AS (
    SELECT spine.*, known.cash_rate_target AS carried_rate,
        CASE WHEN last_day(known.effective_date) = month_end
            THEN known.cash_rate_target END AS month_end_rate
    FROM spine ASOF LEFT JOIN (FROM rates WHERE cash_rate_target IS NOT NULL) known
        ON spine.rate_id = known.rate_id AND month_end >= known.effective_date),
rate_months AS (
    SELECT *, 100 * (month_end_rate - lag(month_end_rate) OVER m) AS change_bps,
        round(100 * (carried_rate - lag(carried_rate) OVER m), 6) AS carried_change_bps
    FROM levels WINDOW m AS (PARTITION BY rate_id ORDER BY month_end))"""

CURATED_CTE = f"""{METRICS_CTE}, {RATE_MONTHS_CTE},
curated AS (
    SELECT series_id, b.rate_id, trade_date, open_price, high_price, low_price, close_price, volume,
        rolling_avg_20d, volatility_14d_ann, cash_rate_target, change_bps AS rate_mom_change_bps
    FROM metrics b
    ASOF LEFT JOIN rates r ON b.rate_id = r.rate_id AND trade_date >= effective_date
    ASOF LEFT JOIN rate_months m ON b.rate_id = m.rate_id AND trade_date >= month_end)"""
