"""Tests for sorts and joins on skewed data, where one key holds most of the rows."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import settings
from tickframe.llm import partitioning
from tickframe.llm.partitioning import filter_by_ids, with_running_totals, salted_join
from tickframe.runtime import scratch_tables

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        yield spark.range(40_000).selectExpr(
            "id", "if(id < 30000, 0, id) key", "2 weight"
        )


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(rows):
    joined_df = salted_join(rows, rows.groupBy("key").count(), "key", "count", ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


def test_salted_join_emits_each_matching_pair_once(rows):
    counts_df = rows.groupBy("key").count()
    right_df = counts_df.select("key", F.explode(F.lit([1, 2, 3])).alias("partner"))
    joined_df = salted_join(rows, counts_df, "key", "count", ["id"], right_df)
    assert joined_df.agg(F.count("*"), F.count_distinct("id", "partner")).first() == (
        120_000,
        120_000,
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")]
)
def test_ids_are_broadcast_only_up_to_threshold(
    spark, rows, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(partitioning, "_MAX_BROADCAST_IDS", bound)
    docs = rows.withColumnRenamed("id", "doc_id")
    ids_df = spark.range(10).toDF("doc_id")
    filtered_df = filter_by_ids(docs, ids_df, "left_anti")
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert filtered_df.agg(F.count("*"), F.min("doc_id")).first() == (39_990, 10)


def test_running_totals_carry_across_blocks(spark, rows):
    with scratch_tables(spark) as checkpoint:
        ranked_df = with_running_totals(rows, ["key", "id"], "weight", checkpoint)
        assert ranked_df.filter("rank = id AND before = 2 * id").count() == 40_000
