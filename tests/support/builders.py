"""Helpers for building small test inputs and inspecting job output."""

import csv
import datetime
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe import schemas
from tickframe.sources.tables import Table

LANDING_SCHEMAS = {
    "bars_raw": schemas.BARS_RAW,
    "rates_raw": schemas.RATES_RAW,
    "bars_as_quoted": schemas.BARS_AS_QUOTED,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "instruments": schemas.INSTRUMENTS,
    "trading_calendar": schemas.TRADING_CALENDAR,
    "quote_responses": schemas.QUOTE_RESPONSES,
    "rate_pages": schemas.RATE_PAGES,
    "rate_files": schemas.RATE_FILES,
    "csv_drops": schemas.CSV_DROPS,
    "quality_log": schemas.QUALITY_LOG,
}
FIRST_DAY = datetime.date(2024, 1, 1)


def day(value: str | int) -> datetime.date:
    """Return a date from an ISO string or a day offset from ``FIRST_DAY``."""
    if isinstance(value, str):
        return datetime.date.fromisoformat(value)
    return FIRST_DAY + datetime.timedelta(value)


def at(date: datetime.date | str, hours: float = 0) -> datetime.datetime:
    """Return the timestamp ``hours`` after midnight UTC on ``date``."""
    midnight = datetime.datetime.fromisoformat(f"{date}T00:00:00+00:00")
    return midnight + datetime.timedelta(hours=hours)


def make_bar(
    seq: int, series: str, date: datetime.date, close: float | None, **overrides
) -> dict:
    """Build a raw bar record, by default fetched at 20:00 UTC on its trade date."""
    fields = {
        "ingest_seq": seq,
        "series_id": series,
        "trade_date": date,
        "close_price": close,
    }
    return {"rate_id": "R", "fetched_at": at(date, 20), **fields, **overrides}


def decision(seq: int, date: datetime.date, rate: float | None, **overrides) -> dict:
    """Build a raw rate decision, by default for rate ``R`` and fetched on its effective date."""
    fields = {"ingest_seq": seq, "effective_date": date, "cash_rate_target": rate}
    return {"rate_id": "R", "fetched_at": at(date), **fields, **overrides}


def make_arrow_table(ddl: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; omitted columns are null. Needs a SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def make_daily_closes(
    spark: SparkSession, **series: Iterable[float | None]
) -> DataFrame:
    """Build a DataFrame with one bar per day for each named series, starting at ``FIRST_DAY``."""
    rows = [
        (name, day(n), close) for name in series for n, close in enumerate(series[name])
    ]
    return make_df(spark, "series_id STRING, trade_date DATE, close_price DOUBLE", rows)


def column(df: DataFrame, name: str, order_by: str = "trade_date") -> list:
    """Collect one column as a list, sorted by ``order_by``."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def write_landing(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write a landing folder; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in LANDING_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """List the data files of a table or one partition. Every write produces new file names."""
    files = Path(table.path, partition).rglob("part-*")
    return {
        path for path in files if not str(path.relative_to(table.path)).startswith("_")
    }


def read_csv_files(table: Table) -> list[dict]:
    """Read the records of a CSV table in file order, using the standard library parser."""
    records = []
    for path in sorted(list_data_files(table)):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
