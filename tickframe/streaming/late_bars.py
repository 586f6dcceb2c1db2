"""Detect bars that arrive after a later trade date of their series and so restate published metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe.operators.frames import union_all, union_distinct, with_hashed_key_bound
from tickframe.operators.sequences import chunked_arrival_order
from tickframe.operators.series import series_window
from tickframe.runtime import Materializer, repartition_by_keys, scratch_tables
from tickframe.schemas import BAR_KEY
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table, month_partitions
from tickframe.streaming.runner import build_foreach_batch_writer

_ARRIVALS = "ingest_seq BIGINT, series_id STRING, trade_date DATE"
_LATE_BARS = f"{_ARRIVALS}, newest_date_seen DATE, days_behind INT, is_revision BOOLEAN"


def get_late_bar_table(lake: Lake) -> Table:
    """Return the table with one row per late-arriving record."""
    return lake.table("live/late_bars", _LATE_BARS, month_partitions("trade_date"))


def get_arrival_table(lake: Lake) -> Table:
    """Return the state table: the deduplicated ``ingest_seq`` and bar key of every record."""
    return lake.table("live/bar_arrivals", _ARRIVALS, month_partitions("trade_date"))


def follow_late_bars(bars: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert late-arriving records into the late bar table. Batches may arrive in any order.

    A record only affects records of its series with a higher ``ingest_seq``, so each series is
    re-evaluated from its lowest ``ingest_seq`` in the batch; for in-order batches that is just the
    batch. Re-evaluating extra records is harmless, so loose bounds are used to avoid a shuffle.
    """
    arrival_table = get_arrival_table(lake)

    def process_batch(batch: DataFrame, _: int) -> None:
        arrival_table.merge(batch, union_distinct)
        with scratch_tables(lake.spark) as materialize:
            candidates = materialize(
                _filter_arrivals_from_batch_start(batch, arrival_table.read())
            )
            min_trade_date = candidates.agg(F.min("trade_date")).first()[0]
            arrivals = (
                arrival_table.read_between("trade_date", min_trade_date)
                if min_trade_date
                else candidates
            )
            timeline = materialize(
                _find_late_and_overtaking_rows(candidates, arrivals, materialize)
            )
            get_late_bar_table(lake).upsert(
                materialize(_with_newest_date(timeline)), ["ingest_seq"]
            )

    return build_foreach_batch_writer(
        bars.select("ingest_seq", *BAR_KEY), lake, "late_bars", process_batch
    )


def _filter_arrivals_from_batch_start(
    batch: DataFrame, arrivals: DataFrame
) -> DataFrame:
    seq = F.col("ingest_seq")
    # Use a literal for the global lower bound so it is pushed down to the scan and skips older files.
    recent = arrivals.filter(seq >= F.lit(batch.agg(F.min(seq)).first()[0]))
    bounded = with_hashed_key_bound(
        recent, batch, "series_id", F.min(seq).alias("from_seq")
    )
    return bounded.filter(seq >= F.col("from_seq")).drop("from_seq")


def _find_late_and_overtaking_rows(
    candidates: DataFrame, arrivals: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the late ``candidates`` with ``is_revision``, plus the later-dated rows that made them late."""
    newest_first = Window.partitionBy("series_id").orderBy(F.desc("trade_date"))
    later_days = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = series_window().rowsBetween(Window.unboundedPreceding, -1)
    seq = F.col("ingest_seq")
    first_seq = F.col("first_seq")
    late_after_seq = F.col("overtaken_at")
    # Earlier trade dates cannot make a row late, so filter them out.
    seq_ranges = (
        with_hashed_key_bound(
            arrivals, candidates, "series_id", F.min("trade_date").alias("since")
        )
        .filter(F.col("trade_date") >= F.col("since"))
        .groupBy(*BAR_KEY)
        .agg(F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"))
    )
    has_late_rows = F.col("last_seq") > late_after_seq
    advances_max_date = late_after_seq.isNull() | (first_seq < late_after_seq)
    causes_late_rows = advances_max_date & (first_seq < F.col("earlier_days_end_at"))
    days = materialize(
        repartition_by_keys(seq_ranges, "series_id")
        .withColumn("overtaken_at", F.min(first_seq).over(later_days))
        .withColumn("earlier_days_end_at", F.max("last_seq").over(earlier_days))
        .filter(has_late_rows | causes_late_rows)
    )
    late_rows = (
        days.filter(has_late_rows)
        .join(candidates, list(BAR_KEY))
        .filter(seq > late_after_seq)
        .select(seq, *BAR_KEY, (seq > first_seq).alias("is_revision"))
    )
    overtaking_rows = days.filter(causes_late_rows).select(
        first_seq.alias("ingest_seq"), *BAR_KEY
    )
    return union_all([late_rows, overtaking_rows])


def _with_newest_date(timeline: DataFrame) -> DataFrame:
    return (
        chunked_arrival_order("series_id")
        .with_running_max(timeline, "newest_date_seen", F.col("trade_date"))
        .filter(F.col("is_revision").isNotNull())
        .withColumn("days_behind", F.datediff("newest_date_seen", "trade_date"))
    )
