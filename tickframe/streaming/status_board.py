"""Streaming table of each series' current status that flags new escalations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe.functions.signals import is_escalation
from tickframe.operators.dedup import deduplicate_bars
from tickframe.operators.series import VOLATILITY_BARS, last_bars, previous, with_status
from tickframe.schemas import BAR_KEY
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table
from tickframe.streaming.runner import build_foreach_batch_writer

# Number of bars needed to compute the current and previous status. Older bars cannot affect either.
_STATE_BAR_COUNT = VOLATILITY_BARS + 2
_NUM_BUCKETS = 32
_BOARD_SCHEMA = """series_id STRING, trade_date DATE, close_price DOUBLE, volatility_14d_ann DOUBLE,
    status STRING, previous_status STRING, is_escalation BOOLEAN,
    recent_bars ARRAY<STRUCT<trade_date: DATE, close_price: DOUBLE, ingest_seq: BIGINT>>"""


def board_table(lake: Lake) -> Table:
    """Return the status board table, with one row per series. ``recent_bars`` holds all streaming state.

    The table is partitioned by a hash of ``series_id``, so a micro-batch rewrites only the buckets with new bars.
    """
    return lake.table(
        "live/status_board",
        _BOARD_SCHEMA,
        {"bucket": f"pmod(hash(series_id), {_NUM_BUCKETS})"},
    )


def follow_status(bars: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a stream writer that upserts the status of each series with new bars, which may arrive out of order."""
    closes = bars.select(*BAR_KEY, "close_price", "ingest_seq")
    board = board_table(lake)
    return build_foreach_batch_writer(
        closes, lake, "status_board", lambda batch, _: board.merge(batch, _update_board)
    )


def _update_board(board: DataFrame, closes: DataFrame) -> DataFrame:
    affected_series = closes.select("series_id").distinct()
    stored_bars = board.join(affected_series, "series_id").select(
        "series_id", F.inline("recent_bars")
    )
    recent_bars = (
        deduplicate_bars(stored_bars.unionByName(closes))
        .transform(last_bars, _STATE_BAR_COUNT)
        .transform(with_status)
        .withColumn("previous_status", previous("status"))
    )
    status_struct = F.struct(
        "trade_date", "close_price", "volatility_14d_ann", "status", "previous_status"
    )
    bar_struct = F.struct("trade_date", "close_price", "ingest_seq")
    updated_rows = (
        recent_bars.groupBy("series_id")
        .agg(
            F.max(status_struct).alias("newest"),
            F.collect_list(bar_struct).alias("recent_bars"),
        )
        .select("series_id", "newest.*", "recent_bars")
        .withColumn(
            "is_escalation", is_escalation(F.col("previous_status"), F.col("status"))
        )
    )
    return board.join(affected_series, "series_id", "left_anti").unionByName(
        updated_rows
    )
