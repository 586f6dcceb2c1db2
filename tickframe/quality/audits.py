"""Audits of raw deliveries: null values, duplicate dates and referential integrity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickframe import events
from tickframe.functions.numbers import finite_or_null
from tickframe.operators.frames import union_all

# Message templates for quality log events; %s is the count.
NULL_CLOSES_DETAIL = "%s null Close values detected"
NULL_RATES_DETAIL = "%s null cash_rate_target values after parse"
DUPLICATES_DETAIL = (
    "%s duplicate date entries found; keeping last (most recent intraday)"
)


@dataclass(frozen=True)
class DeliveryAudit:
    """Null and duplicate checks for one source, given its subject, date and value column names."""

    source_name: str
    subject: str
    date: str
    value: str
    null_detail: str

    def null_values(self, deliveries: DataFrame, *extra_keys: str) -> DataFrame:
        """Return one finding per subject with null or non-finite values, counting duplicates."""
        counts = self._per_subject(deliveries, *extra_keys).agg(
            F.count_if(finite_or_null(F.col(self.value)).isNull()).alias("null_count"),
            F.count("*").alias("row_count"),
        )
        detail = F.format_string(self.null_detail, "null_count")
        finding = events.make_finding(events.NULL_VALUES, detail, events.RETAINED)
        return events.select_findings(counts.filter(F.col("null_count") > 0), finding)

    def duplicate_dates(self, deliveries: DataFrame) -> DataFrame:
        """Return one finding per subject with duplicate dates; n rows on a date count as n - 1."""
        duplicates = (
            deliveries.groupBy(self.subject, self.date)
            .count()
            .filter(F.col("count") > 1)
        )
        counts = self._per_subject(duplicates).agg(
            F.sum(F.col("count") - 1).alias("surplus_rows"),
            F.count("*").alias("repeated_dates"),
        )
        detail = F.format_string(DUPLICATES_DETAIL, "surplus_rows")
        finding = events.make_finding(
            events.DUPLICATE_INDEX, detail, events.DEDUPLICATED
        )
        return events.select_findings(counts, finding)

    def _per_subject(self, df: DataFrame, *extra_keys: str) -> GroupedData:
        source_name = F.lit(self.source_name).alias("source_name")
        return df.groupBy(
            source_name, F.col(self.subject).alias("subject_id"), *extra_keys
        )


BAR_AUDIT = DeliveryAudit(
    events.QUOTES_SOURCE, "series_id", "trade_date", "close_price", NULL_CLOSES_DETAIL
)
RATE_AUDIT = DeliveryAudit(
    events.RATES_SOURCE,
    "rate_id",
    "effective_date",
    "cash_rate_target",
    NULL_RATES_DETAIL,
)


def null_values(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Count null or non-finite close prices per series and rate values per rate."""
    return BAR_AUDIT.null_values(bars).unionByName(RATE_AUDIT.null_values(rates))


def duplicate_dates(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the rows that keep-last deduplication removes from each series and each rate."""
    return BAR_AUDIT.duplicate_dates(bars).unionByName(
        RATE_AUDIT.duplicate_dates(rates)
    )


def find_dangling_ids(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return IDs referenced in one table but missing from another, with affected row counts.

    Outer joins mask these: the only symptom is a null rate or a check that never triggers.
    """

    def find_orphans(
        problem: str, key: str, source: DataFrame, reference: DataFrame
    ) -> DataFrame:
        key_counts = (
            source.dropna(subset=key)
            .groupBy(key)
            .agg(F.count("*").alias("affected_rows"))
        )
        return key_counts.join(
            reference.select(key).distinct(), key, "left_anti"
        ).select(
            F.lit(problem).alias("problem"),
            F.col(key).alias("subject_id"),
            "affected_rows",
        )

    return union_all(
        [
            find_orphans("SERIES_NOT_LISTED", "series_id", bars, instruments),
            find_orphans("SERIES_WITHOUT_BARS", "series_id", instruments, bars),
            find_orphans("RATE_WITHOUT_DECISIONS", "rate_id", bars, rates),
            find_orphans(
                "LISTED_RATE_WITHOUT_DECISIONS", "rate_id", instruments, rates
            ),
            find_orphans(
                "EXCHANGE_WITHOUT_CALENDAR", "exchange_id", instruments, calendar
            ),
        ]
    )
