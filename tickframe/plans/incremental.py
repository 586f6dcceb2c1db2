"""Incremental updates of the curated table."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickframe.operators.dedup import deduplicate_rates
from tickframe.operators.frames import union_all
from tickframe.plans.curate import curate
from tickframe.plans.merges import INSERTED, UNCHANGED
from tickframe.plans.repair import (
    update_month_index,
    apply_incremental_update,
    get_sidecar_table,
)
from tickframe.runtime import materialize, temp_table
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table

_WATERMARK_SCHEMA = "feed STRING, ingest_seq BIGINT, fetched_micros BIGINT"


def build_curated(
    bar_deliveries: DataFrame, rate_deliveries: DataFrame, lake: Lake
) -> None:
    """Fully rebuild the curated table as the baseline for ``update_curated``."""
    lake.curated.overwrite(curate(bar_deliveries, rate_deliveries))
    update_month_index(lake.curated, bar_deliveries)
    _watermark_table(lake).overwrite(
        _compute_watermarks(bars=bar_deliveries, rates=rate_deliveries)
    )


def update_curated(
    bar_deliveries: DataFrame, rate_deliveries: DataFrame, lake: Lake
) -> DataFrame:
    """Apply the deliveries that arrived since the last run and return the changed rows.

    The inputs must contain all deliveries, old and new. Watermarks are committed last, so a failed
    run can be retried, and a run with no new data is a no-op. If the table is missing or was
    written by another job, it is fully rebuilt and all rows are reported as inserted.
    """
    watermark_table = _watermark_table(lake)
    lake.curated.recover()
    watermark_table.recover()
    if not watermark_table.exists():
        build_curated(bar_deliveries, rate_deliveries, lake)
        return lake.curated.read().withColumn("merge_action", F.lit(INSERTED))

    watermarks = {row.feed: row for row in watermark_table.read().collect()}
    new_bars = _filter_new_deliveries(bar_deliveries, watermarks.get("bars"))
    new_rates = _filter_new_deliveries(rate_deliveries, watermarks.get("rates"))
    with temp_table(
        _compute_watermarks(bars=new_bars, rates=new_rates), "arrivals"
    ) as new_watermarks:
        # An old delivery can take precedence over a new one only if its ingest_seq >= min_new_seq.
        min_new_seq = (
            new_watermarks.filter("feed = 'bars'").agg(F.min("lowest_seq")).first()[0]
        )
        candidate_bars = bar_deliveries.filter(
            F.col("ingest_seq") >= F.lit(min_new_seq)
        )
        rates = deduplicate_rates(rate_deliveries)
        store = partial(materialize, label="changes")
        changes = apply_incremental_update(
            lake.curated, candidate_bars, rates, new_rates, store
        )
        watermark_table.merge(new_watermarks.drop("lowest_seq"), _merge_watermarks)
    return changes.filter(F.col("merge_action") != UNCHANGED)


def _watermark_table(lake: Lake) -> Table:
    return get_sidecar_table(lake.curated, "applied_through", _WATERMARK_SCHEMA)


def _filter_new_deliveries(deliveries: DataFrame, applied: Row | None) -> DataFrame:
    if applied is None:
        return deliveries
    is_after_watermark = F.col("fetched_at") > F.timestamp_micros(
        F.lit(applied.fetched_micros)
    )
    return deliveries.filter(
        is_after_watermark | (F.col("ingest_seq") > applied.ingest_seq)
    )


def _compute_watermarks(**feeds: DataFrame) -> DataFrame:
    return union_all(
        deliveries.groupBy(F.lit(feed).alias("feed")).agg(
            F.max("ingest_seq").alias("ingest_seq"),
            F.unix_micros(F.max("fetched_at")).alias("fetched_micros"),
            F.min("ingest_seq").alias("lowest_seq"),
        )
        for feed, deliveries in feeds.items()
    )


def _merge_watermarks(applied: DataFrame, arrived: DataFrame) -> DataFrame:
    return applied.union(arrived).groupBy("feed").max().toDF(*applied.columns)
