"""Tests for stored tables: lossless CSV round trips and fault-tolerant merges."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.builders import at, list_data_files, day, make_df, read_csv_files
from tests.support.compare import assert_rows_equal
from tickframe import paths, runtime, schemas
from tickframe.sources.tables import (
    EXACT_CSV,
    Table,
    IncompleteTableError,
    year_partitions,
)

DDL = "key STRING, dated DATE, amount BIGINT"
EXISTING_ROWS = [
    ("a", day("2023-05-01"), 1),
    ("b", day("2024-05-01"), 2),
    (None, day("2024-06-01"), 3),
]


@pytest.fixture
def table(spark, lake) -> Table:
    table = lake.table("amounts", DDL, year_partitions("dated"))
    table.overwrite(make_df(spark, DDL, EXISTING_ROWS))
    return table


def add_up(stored, changes):
    return (
        stored.union(changes)
        .groupBy("key", "dated")
        .agg(F.sum("amount").alias("amount"))
    )


def test_csv_log_round_trips_arbitrary_text_with_spark_and_standard_readers(
    spark, lake
):
    # The garbled strings are synthetic test data.
    rng = random.Random(6)
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "😀",
        "\0",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    timestamp = at("2025-10-25").replace(microsecond=123456)
    rows = [(timestamp, "quotes", None, text, text, text) for text in texts]
    lake.quality_log.append(make_df(spark, schemas.QUALITY_LOG, rows[:1000]))
    first_files = list_data_files(lake.quality_log)
    lake.quality_log.append(make_df(spark, schemas.QUALITY_LOG, rows[1000:]))

    assert first_files < list_data_files(lake.quality_log)
    assert_rows_equal(lake.quality_log.read(), rows)
    records = read_csv_files(lake.quality_log)
    assert sorted(record["detail"] for record in records) == sorted(texts)
    assert {record["timestamp_utc"] for record in records} == {
        "2025-10-25T00:00:00.123456+00:00"
    }


def test_exact_csv_distinguishes_empty_string_from_null(spark, lake):
    table = lake.table("amounts", DDL, file_format=EXACT_CSV)
    rows = [("", None, None), (None, day(0), -1), (" ", day(0), 2**63 - 1)]
    table.overwrite(make_df(spark, DDL, rows))
    assert_rows_equal(table.read(), rows)


def test_overwrite_rejects_missing_column_before_replacing_data(table):
    with pytest.raises(ValueError, match="amount"):
        table.overwrite(table.read().drop("amount"))
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table, "year=2023")
    changes = [(None, day("2024-06-01"), 30), ("c", day("2025-01-01"), 4)]
    table.upsert(make_df(spark, DDL, changes), ["key", "dated"])
    assert_rows_equal(table.read(), EXISTING_ROWS[:2] + changes)
    assert list_data_files(table, "year=2023") == files_before


def test_failed_merge_leaves_table_unchanged(spark, table):
    failing_df = make_df(spark, DDL, EXISTING_ROWS).withColumn(
        "amount", F.raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["key"])
    table.recover()
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    failing_df = make_df(spark, DDL, EXISTING_ROWS).withColumn(
        "amount", F.raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_overwrite_can_read_from_target_table_and_removes_stale_partitions(table):
    table.overwrite(table.read().filter("key = 'a'"))
    assert_rows_equal(table.read(), EXISTING_ROWS[:1])


def test_incomplete_directory_is_not_treated_as_table(lake):
    table = lake.table("amounts", DDL)
    Path(table.path).mkdir(parents=True)
    assert not table.exists()
    with pytest.raises(IncompleteTableError):
        table.read()


def test_read_between_bounds_are_inclusive(table):
    assert_rows_equal(
        table.read_between("dated", day("2023-05-01"), day("2024-05-01")),
        EXISTING_ROWS[:2],
    )
    assert_rows_equal(table.read_between("dated", day("2024-05-02")), EXISTING_ROWS[2:])


@pytest.fixture
def interrupted_batch(spark, table, monkeypatch):
    """Crash the merge of batch 7 after it moves a partition out, and return the batch's changes."""
    original_rename = paths.rename

    def rename_then_crash(spark, path, new_path):
        original_rename(spark, path, new_path)
        if path.startswith(f"{table.path}/"):
            raise ConnectionError

    changes = make_df(spark, DDL, [("b", day("2024-05-01"), 10)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(paths, "rename", rename_then_crash)
        table.merge(changes, add_up, batch_id=7)
    return changes


def test_partially_swapped_table_is_unreadable_until_recovered(
    table, interrupted_batch
):
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert table.read().count() == len(EXISTING_ROWS)


def test_interrupted_batch_is_applied_exactly_once(table, interrupted_batch):
    for _ in range(2):
        table.merge(interrupted_batch, add_up, batch_id=7)
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], ("b", day("2024-05-01"), 12), EXISTING_ROWS[2]]
    )


def test_interrupted_batch_does_not_undo_later_overwrite(
    spark, table, interrupted_batch
):
    table.overwrite(make_df(spark, DDL, EXISTING_ROWS))
    table.recover()
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored = runtime.materialize(spark.range(3), "numbers")
    assert spark.conf.get(runtime.CHECKPOINT_DIR_SETTING) in stored.inputFiles()[0]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
