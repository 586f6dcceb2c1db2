"""Tests for curated table repairs: shuffle count, and correctness of the optimizations."""

from functools import partial

import pytest

from tests.support.builders import make_bar, day, decision, make_df, settings
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.plans import get_shuffled_columns
from tickframe import schemas
from tickframe.operators import frames
from tickframe.plans import repair
from tickframe.plans.curate import curate
from tickframe.plans.incremental import build_curated
from tickframe.runtime import materialize

HISTORY = [make_bar(n, f"S{n % 3}", day(n // 3), 1.0 + n % 7) for n in range(900)]
REVISIONS = [
    *(make_bar(1000 + n, "S0", day(40), 9.0 + n) for n in range(5)),
    make_bar(1010, "S1", day(250), 3.0),
    make_bar(1011, "S1", day(250), float("nan"), rate_id="Q"),
]
DECISIONS = [
    decision(1, day(0), 4.0),
    decision(2, day(45), 4.5),
    decision(3, day(245), 1.0, rate_id="Q"),
]


@pytest.fixture
def revise(spark, lake):
    """Return a function that applies the revisions and checks the table against a full rebuild."""
    history, revisions = (
        make_df(spark, schemas.BARS_RAW, rows) for rows in (HISTORY, REVISIONS)
    )
    rates = make_df(spark, schemas.RATES_RAW, DECISIONS)
    build_curated(history, rates, lake)
    materialize_changes = partial(materialize, label="changes")

    def apply_and_verify():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            repair.apply_incremental_update(
                lake.curated, revisions, rates, rates.limit(0), materialize_changes
            )
        assert_rows_equal(
            lake.curated.read(),
            collect_sorted_rows(curate(history.union(revisions), rates)),
        )

    return apply_and_verify


def test_curated_rows_are_shuffled_once(spark, revise, monkeypatch):
    df_class, shuffles = type(spark.range(0)), []
    original_write = df_class.write

    def record_and_write(df):
        shuffles.extend(get_shuffled_columns(df))
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(record_and_write))
    revise()
    assert (
        len([columns for columns in shuffles if columns & {"rolling_avg_20d", "old"}])
        == 1
    )


def test_series_sharing_hash_bucket_with_hot_series_keep_their_rows(
    revise, monkeypatch
):
    monkeypatch.setattr(frames, "SUMMARY_SLOTS", 1)
    monkeypatch.setattr(repair, "_BUSY_FROM_DELIVERIES", 5)
    revise()
