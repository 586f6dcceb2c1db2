"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.prose import replace_random_words, words
from tickframe.llm import prefix_tree
from tickframe.llm.jaccard import jaccard_join


def generate_overlapping_texts() -> dict[int, str | None]:
    """Generate clusters, chains, templated texts, duplicates and short texts with shuffled IDs."""
    rng, texts = random.Random(5), []
    for size in (12, 40, 90, 200):
        original = words(rng, size)
        texts += [
            replace_random_words(rng, original, rng.randrange(4))[rng.randrange(3) :]
            for _ in range(40)
        ]
    chain, template = words(rng, 200), words(rng, 60)
    texts += [chain[start : start + 60] for start in range(0, 140, 2)]
    texts += [
        [*template[:size], str(serial)] for serial in range(30) for size in (8, 60)
    ]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randrange(8)) for _ in range(150)
    ]
    joined = [
        rng.choice([" ", "\n", " \x0b"]).join(text) for text in texts + texts[::7]
    ] + [None]
    return dict(zip(rng.sample(range(-500, 500), len(joined)), joined))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(3, 0.9, 300), (5, 0.8, 5000), (1, 1.0, 5000)],
)
def test_finds_each_similar_pair_exactly_once(corpus, width, threshold, tile_shingles):
    texts = generate_overlapping_texts()
    rows = jaccard_join(
        corpus(texts), width, threshold, tile_shingles=tile_shingles
    ).collect()
    assert {row[0]: row[1:] for row in rows} == brute_force.jaccard(
        texts, width, threshold
    )


def test_skipping_intra_cluster_edges_preserves_components(corpus):
    texts = generate_overlapping_texts()
    rows = jaccard_join(
        corpus(texts), 3, 0.9, count_links=False, tile_shingles=200
    ).collect()
    expected = {
        doc_id: row[:2] for doc_id, row in brute_force.jaccard(texts, 3, 0.9).items()
    }
    assert {row[0]: row[1:] for row in rows} == expected


def test_similarity_threshold_is_inclusive(corpus):
    def make_text(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    texts = {
        1: make_text(0, 100),
        2: make_text(0, 90),
        3: make_text(500, 100),
        4: make_text(500, 89),
    }
    rows = sorted(jaccard_join(corpus(texts), width=1, threshold=0.9).collect())
    assert [row.component_id for row in rows] == [1, 1, 3, 4]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5)])
def test_trie_pruning_preserves_all_neighbours(monkeypatch, threshold):
    monkeypatch.setattr(prefix_tree, "_MAX_TABLE_CELLS", 500)
    rng = random.Random(6)
    sets = [set(rng.sample(range(9 + n // 100), rng.randint(1, 8))) for n in range(300)]
    paths = [np.array(sorted(tokens)) for tokens in sets]
    sizes = np.array([len(tokens) + rng.randrange(2) for tokens in sets])
    actual = prefix_tree.PrefixTree(paths[:150], sizes[:150]).neighbours(
        paths, sizes, threshold
    )
    overlaps = {(a, b): len(sets[a] & sets[b]) for a in range(150) for b in range(300)}
    unions = {
        (a, b): int(sizes[a] + sizes[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    expected = [
        pair
        for pair, overlap in overlaps.items()
        if overlap >= threshold * unions[pair]
    ]
    assert (
        sorted((indexed, probe) for indexed, probes in actual for probe in probes)
        == expected
    )
