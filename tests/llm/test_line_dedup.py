"""Tests for line deduplication against a reference that tracks first occurrences in a dict."""

import random

from tests.llm import brute_force
from tickframe.llm.line_dedup import dedup_lines, keep_bitmaps


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(corpus):
    rng = random.Random(13)
    lines = [
        "",
        "nine char",
        "ten chars!",
        "\t TEN Chars!\r",
        "ten  chars!",
        "\xa0ten chars!",
    ]
    lines += ["école école", "École École", "éCOLE éCOLE", "😀" * 9, "😀" * 10]
    lines += [f"a numbered line {n}" for n in range(300)]
    ids = rng.sample(range(-99, 99), 90)
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(200))) for doc_id in ids
    }
    rows = dedup_lines(corpus(texts)).collect()
    assert {row.document.doc_id: row[1:] for row in rows} == brute_force.line_dedup(
        texts
    )


def test_bitmaps_store_only_words_with_dropped_lines(corpus):
    shared_line = "a line that is shared"
    docs = corpus(
        {
            1: f"{shared_line}\n{shared_line}",
            2: "\n" * 191 + f"{shared_line}\n\n{shared_line}",
        }
    )
    assert keep_bitmaps(docs).collect() == [(2, {2: 2**63 - 1, 3: ~0b10}, 2)]
