"""Tests for tokenization and sequence packing."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.prose import generate_text
from tests.support.builders import make_df
from tickframe.llm import tokenizing
from tickframe.llm.genetic import Island
from tickframe.llm.packing import EvolutionConfig, pack_sequences, assemble_sequences
from tickframe.llm.stages import TOKENIZER


def generate_triplet_lengths(num_bins: int) -> list[int]:
    """Generate lengths that exactly fill ``num_bins`` bins of 100; best-fit decreasing needs more."""
    rng = random.Random(0)
    pairs = [(rng.randint(38, 49), rng.randint(25, 26)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]


def test_cached_chunk_encoding_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 60_000)
    tokenizer_json = tokenizing.resolve_tokenizer_path(TOKENIZER).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.ChunkEncoder(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # The garbled texts are synthetic fuzz inputs.
    fragments = [
        *" \n\t\r.,!'sa1é😀\xa0\x85\u2003\u3000\x1c\0—字",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_rejects_non_byte_level_tokenizer(corpus):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.tokenize_documents(
            corpus({}), tokenizing.resolve_tokenizer_path("word_bpe_49k.json"), 8, 2
        )


def test_texts_round_trip_through_packed_sequences(corpus):
    rng = random.Random(3)
    path = tokenizing.resolve_tokenizer_path(TOKENIZER)
    texts = {n: generate_text(rng, n % 5) for n in range(60)} | {
        60: " a" * 63,
        61: " a" * 64,
    }
    packed_df = pack_sequences(
        tokenizing.tokenize_documents(corpus(texts), path, 64, 2),
        64,
        EvolutionConfig(pool_size=20),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64

    ids_by_doc = {doc_id: [] for doc_id in texts}
    tokenizer = Tokenizer.from_file(str(path))
    for row in sorted(packed_df.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts
    assert {ids[-1] for ids in ids_by_doc.values()} == {2}


def test_genetic_packing_beats_best_fit_decreasing_and_is_independent_of_partitioning(
    spark,
):
    lengths = generate_triplet_lengths(40)
    pieces_df = make_df(
        spark, "name INT, length INT, offset STRING", enumerate(lengths)
    )
    results = [
        sorted(pack_sequences(pieces_df.repartition(n), 100).collect()) for n in (1, 5)
    ]
    assert results[0] == results[1]
    num_sequences = len({row.sequence_id for row in results[0]})
    assert 40 <= num_sequences < brute_force.best_fit_decreasing(lengths, 100)


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = np.array(generate_triplet_lengths(30))
    island = Island(lengths, 100, np.random.default_rng(0))
    child, donor = island.founders(2)
    for _ in range(200):
        child = island.crossover(child, donor)
        loads = np.bincount(child, lengths)
        assert (
            0 < loads.min()
            and loads.max() <= 100
            and len(loads) >= island.lower_bound() == 30
        )


def test_lower_bound_accounts_for_space_wasted_by_large_items():
    lengths = np.array([70] * 10 + [40] * 10)
    assert Island(lengths, 100, np.random.default_rng(0)).lower_bound() == 14


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(make_df(spark, "length INT", [(50,), (length,)]), 100)
