"""Tests for minimax sharding against a dynamic programming reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support.builders import settings
from tickframe.llm import sharding


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (7, 0), (7, 150), (400, 0)])
def test_minimizes_largest_shard_size(spark, corpus, monkeypatch, shards, hot_rows):
    monkeypatch.setattr(sharding, "_FAN_OUT", 20)
    rng = random.Random(shards)
    groups = [*(rng.randrange(120) for _ in range(300)), *[60] * hot_rows]
    ids = [group * 1000 + n for n, group in enumerate(groups)]
    texts = {doc_id: "x" * int(rng.paretovariate(1.5) * 9) for doc_id in ids}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = sharding.assign_balanced_shards(
            corpus(texts), shards, F.expr("doc_id div 1000")
        ).collect()

    group_sizes = Counter()
    shard_sizes = Counter()
    next_slot = Counter()
    for row in sorted(rows):
        assert (row.size, row.slot) == (
            len(texts[row.doc_id]) + 1,
            next_slot[row.shard],
        )
        assert max(next_slot, default=0) <= row.shard < shards
        group_sizes[row.doc_id // 1000] += row.size
        shard_sizes[row.shard] += row.size
        next_slot[row.shard] += 1
    assert len(rows) == len(texts)
    assert len({(row.doc_id // 1000, row.shard) for row in rows}) == len(group_sizes)
    assert max(shard_sizes.values()) == brute_force.min_shard_capacity(
        [*group_sizes.values()], shards
    )


def test_written_shards_contain_all_texts_in_slot_order(spark, corpus, tmp_path):
    texts = {n: f"text {n % 15}" for n in range(40)}
    sharding.write_shards(
        corpus(texts), str(tmp_path / "shards"), shards=3, rows_per_file=8
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert {row.doc_id: row.text for row in written_df.collect()} == texts
    assert [
        row.slot for row in written_df.filter("shard = 1 AND part = 0").collect()
    ] == [*range(8)]
