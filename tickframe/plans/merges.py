"""Upsert newly fetched bars and rates into their history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.dates import LOOKBACK_DAYS
from tickframe.operators.dedup import deduplicate_keep_last
from tickframe.runtime import materialize, temp_table
from tickframe.schemas import BAR_KEY, QUOTE_COLUMNS, RATE_KEY
from tickframe.sources import fetches, pages, quotes
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def merge_quotes(
    responses: DataFrame, lake: Lake, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Merge each series' latest usable response; return the bar history with ``merge_action``."""
    parsed = quotes.parse_bars(
        fetches.get_latest_usable_fetches(quotes.validate_responses(responses)), days
    )
    return _upsert_newer(lake.bar_history, parsed, BAR_KEY, QUOTE_COLUMNS).drop(
        "before"
    )


def merge_pages(rate_pages: DataFrame, lake: Lake) -> DataFrame:
    """Merge each rate's latest usable page; return the rate history with its pre-merge values."""
    parsed = pages.parse_decisions(
        fetches.get_latest_usable_fetches(pages.check(rate_pages))
    )
    merged = _upsert_newer(lake.rate_history, parsed, RATE_KEY, ["cash_rate_target"])
    stored_rate = F.col("before.cash_rate_target").alias("stored_rate")
    return merged.select(*RATE_KEY, "cash_rate_target", stored_rate, "merge_action")


def _upsert_newer(
    history: Table, parsed: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Upsert the parsed rows that were fetched no earlier than the matching stored rows.

    Returns the full updated history, with ``merge_action`` and the pre-merge values in ``before``.
    """
    history.recover()
    valid_rows = fetches.filter_valid_rows(parsed).select(
        *keys, *value_columns, "fetched_at", "row_no"
    )
    with temp_table(
        deduplicate_keep_last(valid_rows, keys, ["row_no"]), "fetched"
    ) as incoming:
        stored = history.read_partitions_of(incoming)
        upserts = materialize(
            _select_rows_to_upsert(incoming, stored, keys, value_columns), "merge"
        )
    history.upsert(upserts.select(*history.schema.names), keys)

    is_unmatched = F.col("merge_action").isNull()
    return (
        history.read()
        .join(upserts.select(*keys, "before", "merge_action"), list(keys), "left")
        .withColumn(
            "before",
            F.when(is_unmatched, F.struct(*value_columns)).otherwise(F.col("before")),
        )
        .fillna(UNCHANGED, ["merge_action"])
    )


def _select_rows_to_upsert(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    value_struct = F.struct(*value_columns)
    is_new = F.col("stored_at").isNull()
    stored_values = stored.select(
        *keys, value_struct.alias("before"), F.col("fetched_at").alias("stored_at")
    )
    action = (
        F.when(is_new, INSERTED)
        .when(value_struct != F.col("before"), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        incoming.join(stored_values, list(keys), "left")
        .filter(is_new | (F.col("fetched_at") >= F.col("stored_at")))
        .withColumn("merge_action", action)
    )
