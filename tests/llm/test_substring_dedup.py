"""Tests for suffix arrays and substring deduplication against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.prose import replace_random_words, generate_text, words
from tickframe.llm.substring_dedup import remove_duplicate_substrings
from tickframe.llm.suffix_array import permuted_lcp, build_suffix_array


def assert_matches_brute_force(docs_df, texts: dict, min_length: int, **options):
    rows = remove_duplicate_substrings(docs_df, min_length, **options).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in rows
    }
    assert actual == brute_force.repeats(texts, min_length)


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0a\xff", bytes(range(256))], ids=len
)
@pytest.mark.parametrize("period", [1, 2, 7, 300, 5000])
def test_suffix_array_and_lcp_match_brute_force(alphabet, period):
    rng = random.Random(period)
    for size in (0, 1, 2, 3, 17, 200, 2000):
        text = (bytes(rng.choices(alphabet, k=period)) * size)[:size]
        data = np.frombuffer(text, np.uint8)
        expected = sorted(range(size), key=lambda i: text[i:])
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == expected
        pairs = zip(expected, [size, *expected])
        expected_lcp = [
            len(commonprefix([text[start:], text[prev_start:]]))
            for start, prev_start in pairs
        ]
        assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_substring_dedup_handles_boundary_cases(corpus):
    rng = random.Random(11)
    exact, short, halves, inner = (
        "".join(rng.choices("abcdefgh", k=200)) for _ in range(4)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short[1:]}2",
        f"3{short[1:]}4",
        f"é{inner}è{inner}é",
    ]
    texts += [
        halves,
        halves[:100],
        halves[100:],
        "z" * 200,
        "y" * 201,
        "tiny",
        "tiny",
        "",
        None,
    ]
    texts = dict(enumerate(texts))
    assert_matches_brute_force(corpus(texts), texts, 200)


@pytest.mark.parametrize("shard_bytes", [1 << 21, 400], ids=["roomy", "crowded"])
def test_substring_dedup_handles_near_duplicates_and_shared_passages(
    corpus, shard_bytes
):
    rng = random.Random(12)
    original = words(rng, 80)
    passage = generate_text(rng, 2)
    texts = [" ".join(replace_random_words(rng, original, n % 6)) for n in range(60)]
    texts += [
        f"{generate_text(rng, 1)} {passage[: n * 3]} {generate_text(rng, 1)}"
        for n in range(60)
    ]
    texts += ["".join(rng.choices(["ab" * 9, "a"], k=n)) for n in range(40)] + [
        generate_text(rng, 1500)
    ]
    texts = dict(enumerate(texts))
    assert_matches_brute_force(corpus(texts), texts, 40, shard_bytes=shard_bytes)
