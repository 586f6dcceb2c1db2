"""Table definitions and directory layout of the data lake that the jobs write to."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickframe import schemas
from tickframe.runtime import new_scratch_path
from tickframe.sources.tables import (
    CSV,
    EXACT_CSV,
    PARQUET,
    FileFormat,
    Table,
    month_partitions,
    year_partitions,
)


@dataclass(frozen=True)
class Lake:
    """Catalog of the tables stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(
        self,
        name: str,
        ddl: str,
        partitions: Mapping[str, str] | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Define a table under ``root``. Call this directly for job-specific tables."""
        return Table(
            self.spark, f"{self.root}/{name}", ddl, partitions or {}, file_format
        )

    @property
    def quality_log(self) -> Table:
        """Append-only log of data quality events and their dispositions."""
        return self.table("quality_log", schemas.QUALITY_LOG, file_format=CSV)

    def quarantine(self, name: str) -> Table:
        """Return the table of rows rejected by an ingest job, including their raw text."""
        return self.table(f"quarantine/{name}", schemas.QUARANTINE)

    @property
    def payload_archive(self) -> Table:
        """The raw bytes of every fetched statistics file."""
        return self.table("raw/payloads", schemas.PAYLOAD_ARCHIVE)

    @property
    def raw_bars(self) -> Table:
        """Bars from the latest usable quote response per series, including duplicates."""
        return self.table("raw/bars", schemas.QUOTED_BARS)

    @property
    def raw_rates(self) -> Table:
        """Rate decisions from the latest usable page per rate."""
        return self.table("raw/rates", schemas.PAGE_RATES)

    @property
    def raw_monthly_rates(self) -> Table:
        """Monthly averages from the latest usable statistics file per rate."""
        return self.table("raw/monthly_rates", schemas.FILE_RATES)

    @property
    def bar_deliveries(self) -> Table:
        """Unmodified bar deliveries used as input to a run."""
        return self.table("raw/bar_deliveries", schemas.BARS_RAW)

    @property
    def rate_deliveries(self) -> Table:
        """Unmodified rate decision deliveries used as input to a run."""
        return self.table("raw/rate_deliveries", schemas.RATES_RAW)

    @property
    def raw_bars_csv(self) -> Table:
        """CSV export of the delivered bars in the lookback window."""
        return self.table("raw/bars_csv", schemas.LOOKBACK_BARS, file_format=EXACT_CSV)

    @property
    def bar_history(self) -> Table:
        """The most recently fetched version of every bar."""
        return self.table(
            "history/bars", schemas.BAR_HISTORY, month_partitions("trade_date")
        )

    @property
    def rate_history(self) -> Table:
        """The most recently fetched version of every rate decision."""
        return self.table(
            "history/rates", schemas.RATE_HISTORY, year_partitions("effective_date")
        )

    @property
    def rate_versions(self) -> Table:
        """Every version of each rate decision, with its validity interval (SCD Type 2)."""
        return self.table(
            "history/rate_versions",
            schemas.RATE_VERSIONS,
            year_partitions("effective_date"),
        )

    @property
    def curated(self) -> Table:
        """One row per series and trading day, with its metrics and its policy rate."""
        return self.table(
            "curated/daily", schemas.CURATED, month_partitions("trade_date")
        )

    @property
    def adjusted_bars(self) -> Table:
        """Bars from the second feed, adjusted for splits and dividends."""
        return self.table(
            "curated/adjusted", schemas.ADJUSTED_BARS, year_partitions("trade_date")
        )

    @property
    def curated_csv(self) -> Table:
        """CSV export of the curated table."""
        return self.table("curated/daily_csv", schemas.CURATED, file_format=EXACT_CSV)

    @property
    def trend_series(self) -> Table:
        """Time series for the dashboard charts."""
        return self.table("dashboard/trend_series", schemas.TREND_SERIES)

    @property
    def status_snapshot(self) -> Table:
        """Dashboard status summary for each series."""
        return self.table("dashboard/status_snapshot", schemas.STATUS_SNAPSHOT)

    @property
    def rate_alerts(self) -> Table:
        """Dashboard alerts for material rate changes."""
        return self.table("dashboard/rate_alerts", schemas.RATE_ALERTS)
