"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.prose import replace_random_words, generate_text, words
from tests.support.builders import make_df
from tickframe.llm import stages


def test_packed_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(16)
    question = generate_text(rng, 2)
    original = words(rng, 300)
    clean = {n: generate_text(rng, 6) for n in range(30)} | {30: " ".join(original)}
    low_quality = {n: generate_text(rng, 6).replace(" ", "### ") for n in range(40, 60)}
    stage_cases = {
        60: "Too short.",
        61: f"{clean[0]}\nOK",
        62: " ".join(replace_random_words(rng, original, 3)),
        63: f"{generate_text(rng, 3)} {question}",
    }
    texts = clean | low_quality | stage_cases
    labelled_ids = [*range(20), *range(40, 55)]
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(n in clean) for n in labelled_ids],
        },
        "benchmark": {"item_id": [0], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {*clean, 61}
    assert [piece.length for piece in pieces if piece.doc_id == 61] == [2]


def test_line_dedup_updates_character_count(spark):
    rows = [(1, "a shared line", 13), (2, "é\na shared line", 15), (3, None, None)]
    docs = make_df(spark, "doc_id BIGINT, text STRING, n_chars BIGINT", rows)
    result_df = stages.drop_repeated_lines(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.collect()) == [rows[0], (2, "é", 1), rows[2]]
