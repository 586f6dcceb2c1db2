"""Explicit schemas for the landing and lake tables. Schemas are never inferred from files."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
QUOTE_COLUMNS = (*PRICE_COLUMNS, "volume")
METRIC_COLUMNS = (
    "rolling_avg_20d",
    "volatility_14d_ann",
    "cash_rate_target",
    "rate_mom_change_bps",
)
CURATED_COLUMNS = (
    "series_id",
    "rate_id",
    "trade_date",
    *QUOTE_COLUMNS,
    *METRIC_COLUMNS,
)
BAR_KEY = ("series_id", "trade_date")
RATE_KEY = ("rate_id", "effective_date")

# Maps each bar column to its source field name in the quote feed and the raw CSV files.
QUOTE_FIELD_NAMES = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}

_QUOTE_DDL = "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT"
_HTTP_FETCH_DDL = """rate_id STRING, url STRING, fetched_at TIMESTAMP, http_status INT,
    error_kind STRING, error_text STRING"""

# Landing tables

BARS_RAW = f"""ingest_seq BIGINT, series_id STRING, rate_id STRING, trade_date DATE, {_QUOTE_DDL},
    fetched_at TIMESTAMP"""
RATES_RAW = """ingest_seq BIGINT, rate_id STRING, effective_date DATE, cash_rate_target DOUBLE,
    fetched_at TIMESTAMP"""
BARS_AS_QUOTED = f"""ingest_seq BIGINT, series_id STRING, trade_date DATE, {_QUOTE_DDL},
    fetched_at TIMESTAMP"""
CORPORATE_ACTIONS = """ingest_seq BIGINT, series_id STRING, ex_date DATE, split_ratio DOUBLE,
    dividend DOUBLE"""
INSTRUMENTS = """series_id STRING, instrument_name STRING, instrument_kind STRING, sector STRING,
    exchange_id STRING, rate_id STRING"""
TRADING_CALENDAR = (
    "exchange_id STRING, trade_date DATE, opens_at TIMESTAMP, closes_at TIMESTAMP"
)
QUOTE_RESPONSES = """response_id BIGINT, series_id STRING, fetched_at TIMESTAMP, error_text STRING,
    headers ARRAY<STRUCT<field_name: STRING, ticker: STRING>>,
    quotes ARRAY<STRUCT<local_time: STRING, cells: ARRAY<DOUBLE>>>"""
RATE_PAGES = f"page_id BIGINT, {_HTTP_FETCH_DDL}, html STRING"
RATE_FILES = f"file_id BIGINT, {_HTTP_FETCH_DDL}, payload BINARY"
CSV_DROPS = "drop_id BIGINT, file_kind STRING, series_id STRING, rate_id STRING, csv_text STRING"
QUALITY_LOG = """timestamp_utc TIMESTAMP, source_name STRING, subject_id STRING, event_type STRING,
    detail STRING, disposition STRING"""

# Raw layer

QUOTED_BARS = f"""series_id STRING, rate_id STRING, response_id BIGINT, row_no INT, trade_date DATE,
    {_QUOTE_DDL}, fetched_at TIMESTAMP"""
PAGE_RATES = """rate_id STRING, page_id BIGINT, row_no INT, effective_date DATE,
    cash_rate_target DOUBLE, fetched_at TIMESTAMP"""
FILE_RATES = """rate_id STRING, file_id BIGINT, line_no INT, effective_date DATE,
    cash_rate_target DOUBLE, fetched_at TIMESTAMP"""
LOOKBACK_BARS = f"trade_date DATE, series_id STRING, rate_id STRING, {_QUOTE_DDL}, ingest_seq BIGINT"
PAYLOAD_ARCHIVE = (
    "file_id BIGINT, rate_id STRING, url STRING, fetched_at TIMESTAMP, payload BINARY"
)
QUARANTINE = """source_kind STRING, fetch_id BIGINT, row_no INT, subject_id STRING, reason STRING,
    date_text STRING, value_text STRING, fetched_at TIMESTAMP"""

# History tables, maintained by upsert

BAR_HISTORY = f"series_id STRING, trade_date DATE, {_QUOTE_DDL}, fetched_at TIMESTAMP"
RATE_HISTORY = (
    "rate_id STRING, effective_date DATE, cash_rate_target DOUBLE, fetched_at TIMESTAMP"
)
RATE_VERSIONS = """rate_id STRING, effective_date DATE, version_no INT, cash_rate_target DOUBLE,
    known_from TIMESTAMP, known_until TIMESTAMP, delivery_count BIGINT, last_ingest_seq BIGINT"""

# Curated layer

CURATED = f"""series_id STRING, rate_id STRING, trade_date DATE, {_QUOTE_DDL}, rolling_avg_20d DOUBLE,
    volatility_14d_ann DOUBLE, cash_rate_target DOUBLE, rate_mom_change_bps DOUBLE"""
ADJUSTED_BARS = """series_id STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE,
    low_price DOUBLE, close_price DOUBLE, volume DOUBLE, price_factor DOUBLE, volume_factor DOUBLE,
    first_close DOUBLE, volatility_14d_ann DOUBLE"""

# Dashboard tables

TREND_SERIES = """series_id STRING, trade_date DATE, close_price DOUBLE, rolling_avg_20d DOUBLE,
    volatility_pct DOUBLE, cash_rate_target DOUBLE, watch_level DOUBLE, alert_level DOUBLE"""
STATUS_SNAPSHOT = """series_id STRING, trade_date DATE, close_price DOUBLE, cash_rate_target DOUBLE,
    volatility_14d_ann DOUBLE, rag_label STRING, rag_colour STRING, date_text STRING,
    close_text STRING, rate_text STRING"""
RATE_ALERTS = """series_id STRING, trade_date DATE, rate_id STRING, cash_rate_target DOUBLE,
    change_bps DOUBLE, direction STRING, alert_text STRING"""
