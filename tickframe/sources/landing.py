"""Readers for the landing zone, which stores fetched data as one Parquet table per dataset."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas


@dataclass(frozen=True)
class Landing:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with an explicit schema."""

    spark: SparkSession
    folder: str
    as_streams: bool = False

    @property
    def live(self) -> "Landing":
        """A streaming reader for the same tables, covering both existing and new files."""
        return replace(self, as_streams=True)

    def bars_raw(self) -> DataFrame:
        """Read daily bar deliveries. A higher ``ingest_seq`` is newer; equal values are duplicates."""
        return self._read("bars_raw", schemas.BARS_RAW)

    def rates_raw(self) -> DataFrame:
        """Read rate decision deliveries, sequenced by ``ingest_seq`` as in ``bars_raw``."""
        return self._read("rates_raw", schemas.RATES_RAW)

    def bars_as_quoted(self) -> DataFrame:
        """Read bar deliveries from the second feed, with prices as quoted on the fetch date."""
        return self._read("bars_as_quoted", schemas.BARS_AS_QUOTED)

    def corporate_actions(self) -> DataFrame:
        """Read split and dividend notices. A later notice fully replaces an earlier one."""
        return self._read("corporate_actions", schemas.CORPORATE_ACTIONS)

    def instruments(self) -> DataFrame:
        """Read the requested series, each with its exchange and currently applicable rate."""
        return self._read("instruments", schemas.INSTRUMENTS)

    def trading_calendar(self) -> DataFrame:
        """Read the trading calendar, one row per exchange and trading session."""
        return self._read("trading_calendar", schemas.TRADING_CALENDAR)

    def quote_responses(self) -> DataFrame:
        """Read quote feed responses, one row per request."""
        return self._read("quote_responses", schemas.QUOTE_RESPONSES)

    def rate_pages(self) -> DataFrame:
        """Read fetches of the web pages that list each rate's decisions."""
        return self._read("rate_pages", schemas.RATE_PAGES)

    def rate_files(self) -> DataFrame:
        """Read fetches of each rate's wide-format monthly statistics file."""
        return self._read("rate_files", schemas.RATE_FILES)

    def csv_drops(self) -> DataFrame:
        """Read raw CSV files of bars and rates, one row per file."""
        return self._read("csv_drops", schemas.CSV_DROPS)

    def quality_log(self) -> DataFrame:
        """Read the quality events from previous runs."""
        return self._read("quality_log", schemas.QUALITY_LOG)

    def _read(self, table: str, schema: str) -> DataFrame:
        if self.as_streams:
            # Streaming sources require a directory or glob; a glob also matches single-file tables.
            glob_pattern = f"{self.folder}/{table}[.]parquet"
            return self.spark.readStream.schema(schema).parquet(glob_pattern)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
