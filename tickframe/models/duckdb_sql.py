"""DuckDB reference queries for the model logic that can be expressed in SQL, used in tests."""

from tickframe.operators.duckdb_sql import SERIES_WINDOW, METRICS_CTE

DAILY_RETURNS = f"""
WITH {METRICS_CTE}
SELECT series_id, trade_date, log_return FROM returns WHERE log_return IS NOT NULL ORDER BY ALL"""

_LINKS_CTE = f"""moves AS ({DAILY_RETURNS}),
lengths AS (
    SELECT series_id, sqrt(sum(log_return * log_return)) AS norm FROM moves
    GROUP BY series_id HAVING count(*) >= 60 AND norm > 0),
units AS (
    SELECT series_id, trade_date, log_return / norm AS x FROM moves JOIN lengths USING (series_id)),
links AS (
    SELECT a.series_id AS series_a, b.series_id AS series_b, sum(a.x * b.x) AS similarity
    FROM units a JOIN units b USING (trade_date) GROUP BY ALL HAVING similarity >= 0.95)"""

ALL_LOOKALIKE_PAIRS = f"WITH {_LINKS_CTE} FROM links WHERE series_a < series_b"

LOOKALIKE_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
reached (series_id, other) AS (
    SELECT series_a, series_b FROM links
    UNION SELECT series_id, series_b FROM reached JOIN links ON other = series_a)
SELECT series_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY series_id"""

VOLATILITY_OUTCOMES = f"""
WITH {METRICS_CTE}
SELECT series_id, trade_date, volatility_14d_ann AS current_volatility,
    lead(volatility_14d_ann, 14) OVER s AS actual_volatility
FROM metrics WINDOW {SERIES_WINDOW}
QUALIFY trade_date >= DATE '2025-04-01' AND current_volatility IS NOT NULL"""

RED_OUTCOMES = f"""
WITH {METRICS_CTE}
SELECT series_id, trade_date,
    CASE WHEN count(*) OVER ahead = 10 THEN bool_or(status = 'RED') OVER ahead END AS turned_red
FROM metrics
WINDOW ahead AS (
    PARTITION BY series_id ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING)
QUALIFY trade_date >= DATE '2025-04-01' AND volatility_14d_ann < 0.25"""

VALUE_AT_RISK_DAILY = f"""
WITH {METRICS_CTE},
counted AS (
    SELECT *, count(log_return) OVER s - (log_return IS NOT NULL)::INT AS earlier
    FROM returns WINDOW {SERIES_WINDOW}),
tails AS (
    SELECT series_id, a.trade_date, a.log_return, count(*)::INT AS history_count,
        list_sort(list(b.log_return))[1:ceil(count(*) / 100)::INT] AS worst
    FROM counted a JOIN counted b USING (series_id)
    WHERE b.log_return IS NOT NULL AND b.earlier BETWEEN a.earlier - 250 AND a.earlier - 1
    GROUP BY series_id, a.trade_date, a.log_return HAVING count(*) >= 100)
SELECT series_id, trade_date, history_count, -worst[-1] AS value_at_risk,
    -list_avg(worst) AS expected_shortfall, log_return,
    -log_return - value_at_risk > 1e-9 AS is_breach
FROM tails"""
