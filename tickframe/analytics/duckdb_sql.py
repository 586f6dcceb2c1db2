"""DuckDB SQL reference implementations of the analytics queries, used to verify results in tests."""

from tickframe.operators.duckdb_sql import (
    BARS_CTE,
    SERIES_WINDOW,
    CURATED_CTE,
    METRICS_CTE,
    RATE_MONTHS_CTE,
    RATES_CTE,
    finite_or_null,
    log_return,
    status,
)

_LISTED_CTE = f"""{METRICS_CTE},
listed AS (
    SELECT metrics.*, exchange_id, instrument_kind, instrument_name
    FROM metrics LEFT JOIN instruments USING (series_id))"""

_MOVES_CTE = f"""{RATES_CTE},
moves AS (
    SELECT *, lag(cash_rate_target) OVER r AS rate_before,
        round(100 * (cash_rate_target - lag(cash_rate_target) OVER r), 6) AS bps
    FROM rates WHERE cash_rate_target IS NOT NULL
    WINDOW r AS (PARTITION BY rate_id ORDER BY effective_date) QUALIFY bps <> 0)"""

STATUS_HISTORY_90D = f"""
WITH {METRICS_CTE}
SELECT series_id, trade_date, close_price, rolling_avg_20d, direction, volatility_14d_ann, status
FROM metrics WHERE trade_date >= newest_date - 90"""

VIEW_SUMMARY_90D = f"""
WITH {METRICS_CTE},
recent AS (
    SELECT *, CASE WHEN close_price > 0 THEN close_price END AS price,
        max(close_price) OVER s AS peak
    FROM metrics WHERE trade_date >= newest_date - 90 WINDOW {SERIES_WINDOW})
SELECT series_id, count(*) AS bar_count, count(*) FILTER (status = 'AMBER') AS amber_days,
    count(*) FILTER (status = 'RED') AS red_days, min(price) AS lowest_close,
    max(price) AS highest_close,
    100 * (arg_max(price, trade_date) - arg_min(price, trade_date)) / arg_min(price, trade_date)
        AS change_pct,
    max(100 * (peak - price) / peak) AS max_drawdown_pct
FROM recent GROUP BY series_id"""

SECTOR_SUMMARY_90D = f"""
WITH trading AS (
    FROM ({VIEW_SUMMARY_90D}) WHERE series_id IN (
        SELECT series_id FROM bars_raw
        WHERE trade_date >= (SELECT max(trade_date) - 90 FROM bars_raw)))
SELECT exchange_id, sector, count(bar_count) AS series_count,
    count(*) - count(bar_count) AS stopped_count, count(*) FILTER (change_pct > 0) AS rising_count,
    count(*) FILTER (change_pct < 0) AS falling_count,
    sum(amber_days) / sum(bar_count) AS amber_share, sum(red_days) / sum(bar_count) AS red_share
FROM (SELECT DISTINCT series_id FROM bars_raw) LEFT JOIN trading USING (series_id)
LEFT JOIN instruments USING (series_id) GROUP BY ALL"""

VOLUME_SURGES = f"""
WITH {METRICS_CTE}
SELECT series_id, a.trade_date, a.volume, sum(b.volume)::DOUBLE / count(*) AS usual_volume,
    a.volume / usual_volume AS factor, a.log_return
FROM returns a JOIN returns b USING (series_id)
WHERE b.bar_no BETWEEN a.bar_no - 20 AND a.bar_no - 1 AND b.volume > 0
GROUP BY series_id, a.trade_date, a.volume, a.log_return HAVING count(*) >= 10 AND factor >= 3"""

TREND_DIRECTION = f"""
WITH {METRICS_CTE} SELECT series_id, trade_date, close_price, rolling_avg_20d, direction FROM metrics"""

TREND_CROSSOVERS = f"""
WITH {METRICS_CTE},
starts AS (
    SELECT *, row_number() OVER s AS place FROM metrics WHERE direction IN ('UP', 'DOWN')
    WINDOW {SERIES_WINDOW} QUALIFY direction IS DISTINCT FROM lag(direction) OVER s)
SELECT series_id, trade_date, direction, close_price, rolling_avg_20d,
    lag(trade_date) OVER s AS prior_trend_start, place - lag(place) OVER s AS prior_trend_bars
FROM starts WINDOW {SERIES_WINDOW} QUALIFY prior_trend_start IS NOT NULL"""

MONTHLY_BARS = f"""
WITH {BARS_CTE},
months AS (
    SELECT series_id, last_day(trade_date) AS month_end, count(*) AS bar_count,
        arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
        try_cast(sum(volume) AS BIGINT) AS volume
    FROM bars GROUP BY ALL)
SELECT m.*, (m.close_price - p.close_price) / nullif(p.close_price, 0) AS month_return
FROM months m LEFT JOIN months p
    ON p.series_id = m.series_id AND last_day(p.month_end + 1) = m.month_end"""

EWMA_VOLATILITY = f"""
WITH {METRICS_CTE},
histories AS (
    SELECT series_id, trade_date, log_return, count(log_return) OVER s AS return_count,
        list(log_return * log_return) FILTER (log_return IS NOT NULL) OVER s AS squares
    FROM returns WINDOW {SERIES_WINDOW}),
weighted AS (
    SELECT * EXCLUDE (squares), CASE WHEN return_count >= 7 THEN
        sqrt(252 * list_reduce(squares, lambda v, r: 0.94 * v + 0.06 * r)) END AS ewma_volatility
    FROM histories)
SELECT *, {status("ewma_volatility")} AS status FROM weighted"""

STATUS_EPISODES = f"""
WITH {METRICS_CTE},
islands AS (
    SELECT *,
        bar_no - row_number() OVER (PARTITION BY series_id, status ORDER BY trade_date) AS island
    FROM metrics),
episodes AS (
    SELECT series_id, min(trade_date) AS start_date, max(trade_date) AS end_date, status,
        count(*) AS bar_count, max(volatility_14d_ann) AS peak_volatility
    FROM islands GROUP BY series_id, status, island)
SELECT *, lag(status) OVER (PARTITION BY series_id ORDER BY start_date) AS previous_status,
    end_date = max(end_date) OVER (PARTITION BY series_id) AS is_ongoing
FROM episodes"""

STATUS_TRANSITIONS = f"""
WITH {_LISTED_CTE},
counts AS (
    SELECT a.instrument_kind, a.status AS from_status, b.status AS to_status,
        count(*) AS transition_count
    FROM listed a JOIN metrics b ON a.series_id = b.series_id AND b.bar_no = a.bar_no + 1
    GROUP BY ALL)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY instrument_kind, from_status)
    AS probability
FROM counts"""

WATCHLIST_TOP_VOLATILITY = f"""
WITH {_LISTED_CTE},
candidates AS (
    FROM listed QUALIFY trade_date = newest_date AND volatility_14d_ann >= 0.15
        AND max(trade_date) OVER (PARTITION BY exchange_id) - trade_date <= 7)
SELECT exchange_id,
    (row_number() OVER (PARTITION BY exchange_id
        ORDER BY round(volatility_14d_ann, 9) DESC, series_id))::INT AS watch_rank,
    series_id, instrument_name, trade_date, volatility_14d_ann, status
FROM candidates QUALIFY watch_rank <= 10"""

THRESHOLD_BACKTEST = f"""
WITH {METRICS_CTE},
tested AS (
    SELECT a.volatility_14d_ann AS volatility,
        bool_or(b.close_price > 0 AND b.close_price < 0.95 * a.close_price) IS TRUE AS fell
    FROM metrics a JOIN metrics b
        ON a.series_id = b.series_id AND b.bar_no BETWEEN a.bar_no + 1 AND a.bar_no + 10
    WHERE a.volatility_14d_ann IS NOT NULL AND a.close_price > 0
    GROUP BY a.series_id, a.bar_no, a.volatility_14d_ann HAVING count(*) = 10),
checked AS (
    SELECT pct::INT AS threshold_pct, volatility >= pct / 100 AS warned, fell
    FROM range(10, 45, 5) thresholds (pct) LEFT JOIN tested ON true),
counts AS (
    SELECT threshold_pct, count(*) FILTER (warned AND fell) AS hits,
        count(*) FILTER (warned AND NOT fell) AS false_alarms,
        count(*) FILTER (NOT warned AND fell) AS misses,
        count(*) FILTER (NOT warned AND NOT fell) AS quiet_bars
    FROM checked GROUP BY ALL)
SELECT *, hits / nullif(hits + false_alarms, 0) AS warning_precision,
    hits / nullif(hits + misses, 0) AS fall_recall
FROM counts"""

STATUS_AS_KNOWN_MONTHLY = f"""
WITH {METRICS_CTE},
landed AS (
    SELECT series_id, month_end, trade_date, {finite_or_null("close_price")} AS price
    FROM (SELECT DISTINCT series_id, last_day(trade_date) AS month_end FROM bars_raw)
    JOIN bars_raw USING (series_id)
    WHERE trade_date <= month_end AND make_timestamp(epoch_us(fetched_at))::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY series_id, month_end, trade_date ORDER BY ingest_seq DESC) = 1),
latest AS (
    SELECT *, {log_return("price", "lead(price) OVER k")} AS r FROM landed
    WINDOW k AS (PARTITION BY series_id, month_end ORDER BY trade_date DESC)
    QUALIFY row_number() OVER k <= 14),
known AS (
    SELECT series_id, month_end, max(trade_date) AS known_date,
        CASE WHEN count(r) >= 7 THEN sqrt(252) * stddev_samp(r) END AS known_volatility
    FROM latest GROUP BY series_id, month_end)
SELECT known.*, {status("known_volatility")} AS known_status, status AS final_status,
    known_status <> status AS is_restated
FROM known JOIN metrics m ON m.series_id = known.series_id AND trade_date = known_date"""

ASOF_RATE_AS_KNOWN = f"""
WITH {BARS_CTE},
candidates AS (
    SELECT series_id, trade_date, b.rate_id, effective_date, r.ingest_seq AS seq,
        {finite_or_null("cash_rate_target")} AS rate, r.fetched_at <= b.fetched_at AS had_landed
    FROM bars b LEFT JOIN rates_raw r ON r.rate_id = b.rate_id AND effective_date <= trade_date),
chosen AS (
    SELECT series_id, trade_date, rate_id,
        max(effective_date) FILTER (had_landed) AS known_effective_date,
        last(rate ORDER BY effective_date, seq) FILTER (had_landed) AS known_rate,
        last(rate ORDER BY effective_date, seq) AS final_rate
    FROM candidates GROUP BY ALL)
SELECT *, known_rate IS DISTINCT FROM final_rate AS is_restated FROM chosen"""

MARKET_BREADTH_DAILY = f"""
WITH {_LISTED_CTE}
SELECT exchange_id, trade_date, count(*) AS series_count,
    count(*) FILTER (status = 'GREEN') AS green_count,
    count(*) FILTER (status = 'AMBER') AS amber_count,
    count(*) FILTER (status = 'RED') AS red_count,
    count(*) FILTER (status = 'NO_DATA') AS no_data_count,
    count(*) FILTER (log_return > 0) AS advancing, count(*) FILTER (log_return < 0) AS declining,
    median(volatility_14d_ann) AS median_volatility
FROM listed GROUP BY ALL"""

EXCHANGE_COMPOSITE_INDEX = f"""
WITH {_LISTED_CTE},
days AS (
    SELECT exchange_id, trade_date, count(*) AS member_count, avg(log_return) AS r FROM listed
    WHERE instrument_kind = 'share' AND exchange_id IS NOT NULL AND log_return IS NOT NULL
    GROUP BY ALL),
indexed AS (
    SELECT * EXCLUDE (r), 100 * exp(sum(r) OVER e) AS index_level,
        CASE WHEN row_number() OVER e >= 7
            THEN sqrt(252) * stddev_samp(r) OVER (e ROWS 13 PRECEDING) END AS volatility_14d_ann
    FROM days WINDOW e AS (PARTITION BY exchange_id ORDER BY trade_date))
SELECT *, {status("volatility_14d_ann")} AS status FROM indexed"""

ROLLING_BETA_TO_INDEX = f"""
WITH {METRICS_CTE},
pairs AS (
    SELECT a.series_id, trade_date, a.log_return AS y, b.log_return AS x
    FROM returns a JOIN returns b USING (trade_date)
    WHERE b.series_id = '^NORVIA60' AND a.series_id <> b.series_id AND x + y IS NOT NULL)
SELECT series_id, trade_date, (count(*) OVER q)::INT AS pair_count,
    CASE WHEN min(x) OVER q < max(x) OVER q THEN regr_slope(y, x) OVER q END AS beta,
    CASE WHEN min(x) OVER q < max(x) OVER q AND min(y) OVER q < max(y) OVER q
        THEN corr(y, x) OVER q END AS correlation
FROM pairs WINDOW q AS (PARTITION BY series_id ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY pair_count >= 30"""

MONTHLY_RATE_CHANGE = f"""
WITH {RATE_MONTHS_CTE} SELECT rate_id, month_end, month_end_rate, change_bps FROM rate_months"""

RATE_STANCE = f"""
WITH {RATE_MONTHS_CTE}
SELECT rate_id, month_end, carried_rate, carried_change_bps AS change_bps,
    CASE sign(carried_change_bps) WHEN 1 THEN 'TIGHTENING' WHEN -1 THEN 'EASING'
        WHEN 0 THEN 'ON_HOLD' END AS stance
FROM rate_months"""

RATE_CYCLES = f"""
WITH {_MOVES_CTE},
islands AS (
    SELECT *, CASE WHEN bps > 0 THEN 'TIGHTENING' ELSE 'EASING' END AS stance,
        row_number() OVER (PARTITION BY rate_id ORDER BY effective_date)
            - row_number() OVER (PARTITION BY rate_id, bps > 0 ORDER BY effective_date) AS island
    FROM moves)
SELECT rate_id,
    (row_number() OVER (PARTITION BY rate_id ORDER BY min(effective_date)))::INT AS cycle_no,
    stance, min(effective_date) AS start_date, max(effective_date) AS end_date,
    count(*) AS move_count, arg_min(rate_before, effective_date) AS rate_before,
    arg_max(cash_rate_target, effective_date) AS rate_after, sum(bps) AS total_bps
FROM islands GROUP BY rate_id, stance, island"""

CUT_WITH_RISING_VOLATILITY = f"""
WITH {CURATED_CTE}
SELECT series_id, trade_date, rate_id, round(rate_mom_change_bps, 6) AS change_bps,
    volatility_14d_ann, lag(volatility_14d_ann, 14) OVER s AS earlier_volatility
FROM curated WINDOW {SERIES_WINDOW}
QUALIFY change_bps <= -25 AND volatility_14d_ann - earlier_volatility > 1e-9"""

ACTIVITY_BY_RATE_STANCE = f"""
WITH {BARS_CTE},
activity AS (
    SELECT rate_id, series_id, last_day(trade_date) AS month_end,
        sum(volume)::DOUBLE / count(*) AS mean_volume
    FROM bars WHERE rate_id IS NOT NULL AND volume > 0 GROUP BY ALL),
ratios AS (
    SELECT rate_id, a.month_end, a.mean_volume / p.mean_volume AS ratio
    FROM activity a JOIN activity p USING (rate_id, series_id)
    WHERE last_day(p.month_end + 1) = a.month_end)
SELECT rate_id, month_end, stance, count(*) AS series_count,
    count(*) FILTER (ratio > 1) AS expanding_count,
    count(*) FILTER (ratio < 1) AS compressing_count, median(ratio) AS median_volume_ratio
FROM ratios LEFT JOIN ({RATE_STANCE}) USING (rate_id, month_end) GROUP BY ALL"""

RATE_MOVE_EVENT_STUDY = f"""
WITH {METRICS_CTE}, {_MOVES_CTE},
anchors AS (
    SELECT series_id, CASE WHEN bps < 0 THEN 'Cut' ELSE 'Hike' END AS direction, effective_date,
        min(bar_no) AS anchor
    FROM moves JOIN instruments USING (rate_id) JOIN returns USING (series_id)
    WHERE abs(bps) >= 25 AND trade_date BETWEEN effective_date AND effective_date + 7 GROUP BY ALL)
SELECT direction, (bar_no - anchor)::INT AS bar_offset, count(*) AS observation_count,
    avg(log_return) AS mean_return, avg(abs(log_return)) AS mean_abs_return
FROM anchors JOIN returns USING (series_id)
WHERE abs(bar_no - anchor) <= 5 AND log_return IS NOT NULL GROUP BY ALL"""

RATE_SENSITIVITY = f"""
WITH {CURATED_CTE},
observations AS (
    SELECT series_id, {log_return("close_price", "lag(close_price) OVER s")} AS y,
        CASE WHEN rate_id = lag(rate_id) OVER s
            THEN round(100 * (cash_rate_target - lag(cash_rate_target) OVER s), 6) END AS x
    FROM curated WINDOW {SERIES_WINDOW})
SELECT series_id, count(*) AS observation_count, count(*) FILTER (x <> 0) AS move_count,
    regr_slope(y, x) AS return_per_bp, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM observations WHERE x + y IS NOT NULL GROUP BY series_id
HAVING observation_count >= 30 AND move_count >= 3 AND min(x) < max(x)"""

VOLATILITIES_BY_EXCHANGE = f"""
WITH {_LISTED_CTE}
SELECT exchange_id, year(trade_date) AS data_year, volatility_14d_ann AS volatility
FROM listed WHERE volatility_14d_ann IS NOT NULL"""

RETURNS_NET_OF_FUNDING = f"""
WITH {BARS_CTE}, {RATES_CTE},
steps AS (
    SELECT series_id, trade_date, rate_id, lag(trade_date) OVER s AS previous_date,
        close_price / lag(close_price) OVER s AS price_growth
    FROM bars WHERE close_price > 0 WINDOW {SERIES_WINDOW} QUALIFY previous_date IS NOT NULL),
days AS (SELECT *, unnest(range(previous_date, trade_date, INTERVAL 1 DAY)) AS held FROM steps),
funded AS (
    SELECT series_id, trade_date, d.rate_id, previous_date, price_growth,
        CASE WHEN count(*) = count(cash_rate_target)
            THEN product(1 + cash_rate_target / 36500) END AS funding_growth
    FROM days d ASOF LEFT JOIN (FROM rates WHERE cash_rate_target BETWEEN -100 AND 100) r
        ON d.rate_id = r.rate_id AND held >= effective_date
    GROUP BY ALL)
SELECT *, price_growth / funding_growth AS net_growth,
    100 * coalesce(product(net_growth) OVER s, 1) AS net_index
FROM funded WINDOW {SERIES_WINDOW}"""
