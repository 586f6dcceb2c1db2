"""Test the built-in corpus queries on the sample tables against Python and SQL references."""

import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support.compare import assert_rows_equal, run_duckdb_sql
from tickframe.catalog import get_package_queries
from tickframe.llm import duckdb_sql
from tickframe.llm.stages import TOKENIZER
from tickframe.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def rows_of(spark, sample):
    """Yield a lookup of rows by query name. Queries run concurrently, as each is latency-bound."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, sample).collect(), query)
            for name, query in get_package_queries("llm").items()
        }
        yield lambda name: futures[name].result()


def index_by_id(rows) -> dict:
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def test_shards_are_balanced_and_colocate_duplicates(rows_of, sample_texts):
    rows = rows_of("minimax_sharding")
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = {
        i: (len(data) + 1, zlib.crc32(data), "bytes") for i, data in encoded.items()
    }
    assert index_by_id([row[:4] for row in rows]) == expected
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
    shards = [[row for row in rows if row.shard == shard] for shard in range(16)]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert max(sizes) < 1.3 * min(sizes)


def test_flags_documents_containing_benchmark_items(
    rows_of, sample_texts, sample_table
):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.upper()))

    items = [normalize(row["text"]) for row in sample_table("benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {i: (any(item in text for item in items),) for i, text in texts.items()}
    assert (
        index_by_id([row[:2] for row in rows_of("template_decontamination")])
        == expected
    )
    assert (True,) in expected.values()


def test_quality_statistics_are_exact_and_predictions_match_labels(
    rows_of, sample_texts, sample_table
):
    rows = rows_of("boosted_quality")
    expected = {
        doc_id: brute_force.compute_text_stats(text)
        for doc_id, text in sample_texts.items()
    }
    assert index_by_id([row[:6] for row in rows]) == expected
    assert not any(row.kept and row.base_failed for row in rows)
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = [row for row in sample_table("labels") if row["doc_id"] in predictions]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.98
    )


def test_packing_preserves_token_ids_and_is_no_worse_than_best_fit_decreasing(
    rows_of, sample_texts
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    expected = set()
    for doc_id, text in sample_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.add(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = rows_of("genetic_packing")
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= brute_force.best_fit_decreasing(
        [row.length for row in rows], 1024
    )


def test_components_and_edge_counts_match_all_pairs_reference(rows_of, sample_texts):
    assert index_by_id(rows_of("prefix_tree_join")) == brute_force.jaccard(
        sample_texts, 3, 0.9
    )


def test_base_pii_spans_match_reference_and_are_retained(rows_of, sample_texts):
    rows = rows_of("weak_supervision_pii")
    assert index_by_id(rows).keys() == sample_texts.keys()
    for row in rows:
        spans = brute_force.find_base_spans(sample_texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        )
        assert row[1:6] == (*counts, sha256(",".join(serialized).encode()).hexdigest())
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized


def test_toxicity_is_accurate_on_held_out_labels(rows_of, sample_texts, sample_table):
    rows = {row.doc_id: row for row in rows_of("fuzzy_toxicity")}
    assert rows.keys() == sample_texts.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in rows.items()
    )
    labels = [row for row in sample_table("labels") if rows[row["doc_id"]].held_out]
    outcomes = [(rows[row["doc_id"]].predicted, row["toxic"]) for row in labels]
    assert np.mean([predicted == toxic for predicted, toxic in outcomes]) > 0.9
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_substring_dedup_matches_reference(rows_of, sample_texts):
    expected = {}
    for doc_id, (spans, remaining) in brute_force.repeats(sample_texts, 200).items():
        size = len(sample_texts[doc_id].encode())
        expected[doc_id] = (
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
    assert index_by_id(rows_of("suffix_array_dedup")) == expected


def test_line_dedup_keeps_duplicate_lines_only_in_first_document(rows_of, sample_texts):
    expected = {
        doc_id: (num_lines, num_dropped, sha256(text.encode()).hexdigest())
        for doc_id, (text, num_lines, num_dropped) in brute_force.line_dedup(
            sample_texts
        ).items()
    }
    assert index_by_id(rows_of("bitmap_line_dedup")) == expected


def test_url_filter_applies_longest_matching_rule(rows_of, sample_table):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("example.com", "/de/", "block"),
        ("org", "/fr/", "allow"),
    ]
    pages = sample_table("pages")
    expected = {
        page["page_id"]: brute_force.evaluate_url_rules(page["url"], rules)
        for page in pages
    }
    assert index_by_id(rows_of("range_join_url_filter")) == expected


@pytest.mark.parametrize("name", ["bitmap_line_dedup", "range_join_url_filter"])
def test_query_matches_duckdb_reference(rows_of, sample, name):
    assert_rows_equal(
        run_duckdb_sql(getattr(duckdb_sql, name.upper()), sample), rows_of(name)
    )
