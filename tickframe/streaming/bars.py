"""Streaming jobs that maintain the latest version of every bar and the curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe import schemas
from tickframe.operators.dedup import deduplicate_bars, deduplicate_rates
from tickframe.operators.frames import union_all
from tickframe.plans.repair import apply_incremental_update
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table, month_partitions, year_partitions
from tickframe.streaming.runner import build_foreach_batch_writer


def get_bar_table(lake: Lake) -> Table:
    """Return the table holding the latest record for each bar, by ``ingest_seq``."""
    return lake.table("live/bars", schemas.BARS_RAW, month_partitions("trade_date"))


def get_rate_table(lake: Lake) -> Table:
    """Return the table holding the latest record for each rate decision, by ``ingest_seq``."""
    return lake.table(
        "live/rates", schemas.RATES_RAW, year_partitions("effective_date")
    )


def curated_table(lake: Lake) -> Table:
    """Return the curated table. It includes ``ingest_seq`` so it can also serve as per-bar state."""
    ddl = f"{schemas.CURATED}, ingest_seq BIGINT"
    return lake.table("live/curated", ddl, month_partitions("trade_date"))


def follow_bars(bars: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert incoming bars into the bar table. An older record never replaces a newer one."""

    def process_batch(batch: DataFrame, _: int) -> None:
        get_bar_table(lake).merge(
            batch,
            lambda existing, updates: deduplicate_bars(existing.unionByName(updates)),
        )

    return build_foreach_batch_writer(bars, lake, "bars", process_batch)


def follow_curated(bars: DataFrame, rates: DataFrame, lake: Lake) -> DataStreamWriter:
    """Incrementally update ``curated_table``, recomputing only the rows each batch can affect.

    Both streams feed one query, so the tables have a single writer whichever stream is ahead.
    """
    rate_table = get_rate_table(lake)

    def process_batch(batch: DataFrame, _: int) -> None:
        new_rates = batch.filter(~F.col("is_bar")).select(*rates.columns)
        rate_table.merge(
            new_rates,
            lambda existing, updates: deduplicate_rates(existing.unionByName(updates)),
        )
        apply_incremental_update(
            curated_table(lake), batch.filter("is_bar"), rate_table.read(), new_rates
        )

    combined_stream = union_all(
        [
            bars.withColumn("is_bar", F.lit(True)),
            rates.withColumn("is_bar", F.lit(False)),
        ]
    )
    return build_foreach_batch_writer(combined_stream, lake, "curated", process_batch)
