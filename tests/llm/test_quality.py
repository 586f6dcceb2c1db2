"""Tests for text statistics and the gradient-boosted quality model. The junk text is synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm import brute_force
from tickframe.llm import quality
from tickframe.llm.boosting import GradientBoostingTrainer
from tickframe.llm.corpus import sample_labels, read_table


def test_statistics_match_reference_on_repetition_and_unusual_whitespace(corpus):
    rng = random.Random(1)
    fragments = [
        "a",
        "a ",
        "b c ",
        "é😀",
        "\n",
        "\r\n",
        "\x0b",
        "\x1f",
        "\xa0",
        "\0",
        "#<",
        "w" * 300,
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 12)], k=n % 70))
        for n in range(400)
    ]
    stats_df = corpus(enumerate(texts)).select(
        "doc_id", quality.text_statistics(F.col("text"))
    )
    actual = [counts[:5] for _, counts in sorted(stats_df.collect())]
    assert actual == [brute_force.compute_text_stats(text) for text in texts]


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(9 * features) @ [1, 1, 1] + features @ [2, -2, 0]
    model = GradientBoostingTrainer(depth=4).fit(
        features, (signal > 0.5).astype(int), directions=[1, -1, 0]
    )

    def compute_score_deltas(feature_idx: int) -> np.ndarray:
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_idx] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.probabilities(grid).reshape(50, 40))

    assert compute_score_deltas(0).min() >= -1e-12 and compute_score_deltas(0).max() > 0
    assert compute_score_deltas(1).max() <= 1e-12 and compute_score_deltas(1).min() < 0
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_learned_feature_interaction_generalizes_to_held_out_rows():
    features = np.random.default_rng(1).random((4000, 2))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = GradientBoostingTrainer().fit(
        features[:3000], labels[:3000], directions=[0, 0]
    )
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_predictions_are_accurate_on_held_out_labels(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    scored_df = quality.score_quality(
        docs, labels.filter("doc_id % 2 = 0"), max_training_rows=180
    )
    held_out = (
        scored_df.join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.97
    assert any(not row.kept for row in held_out)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = spark.range(5000).selectExpr("id doc_id", "nullif(id % 3, 2) quality")
    samples = [
        sample_labels(labels.repartition(n), "quality", 100).collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
