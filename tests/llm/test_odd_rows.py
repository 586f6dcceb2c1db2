"""Test every query and stage on null, duplicate, empty and very long rows, and on empty tables."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import PIPELINE_STAGES
from tests.llm.prose import generate_text
from tests.support.plans import get_global_sort_keys, plan_recorder
from tickframe.catalog import get_package_queries
from tickframe.llm.corpus import read_table

RNG = random.Random(15)
TWICE = generate_text(RNG, 5)
TIED = generate_text(RNG, 5)
LONG = generate_text(RNG, 20_000)
DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, TWICE),
    (4, TWICE),
    (5, TIED),
    (6, TIED),
]
DOCUMENTS += [
    (7, LONG),
    (7, None),
    (8, "x" * 300_000),
    (None, generate_text(RNG, 5)),
    (None, None),
]
TABLES = {
    "documents": {
        "doc_id": [row[0] for row in DOCUMENTS],
        "text": [row[1] for row in DOCUMENTS],
    },
    "pages": {
        "page_id": [row[0] for row in DOCUMENTS],
        "url": [None, "", "a://b.net/", LONG] * 3,
    },
    "labels": {
        "doc_id": [None, 4, 4, 5],
        "quality": [0, 1, 1, None],
        "toxic": [1, 1, None, 0],
    },
    "benchmark": {"item_id": [None, 1, 1, 2], "text": [TIED, None, None, ""]},
}
CONFLICTING_COLUMN_NAMES = "id row key size group rank count hash data label lines document n_dropped kept".split()

# These queries return one result per input row; all others return one per distinct non-null ID.
ROW_LEVEL_QUERIES = {
    "minimax_sharding",
    "boosted_quality",
    "fuzzy_toxicity",
    "range_join_url_filter",
}
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [4, 5, 6, 7],
    "line_dedup": [1, 2, 3, 4, 5, 6, 7, 8],
    "ngram_jaccard_join": [1, 2, 3, 4, 5, 7, 8],
    "benchmark_decontamination": [1, 2, 3, 4, 7, 8],
}
JOBS_WITHOUT_PYTHON_UDFS = {
    "minimax_sharding",
    "weak_supervision_pii",
    "bitmap_line_dedup",
    "line_dedup",
    "range_join_url_filter",
}


def stage_as_job(stage):
    return lambda spark, data_dir: stage(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


JOBS = get_package_queries("llm") | {
    name: stage_as_job(stage) for name, stage in PIPELINE_STAGES[:-1]
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Map (job, dataset) to a future of the result rows and the final and intermediate plans."""
    data_dirs = {
        dataset: tmp_path_factory.mktemp(dataset) for dataset in ("odd", "empty")
    }
    for name, columns in TABLES.items():
        table = pa.table(columns)
        for extra_column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(extra_column, [["extra"] * len(table)])
        pq.write_table(table, data_dirs["odd"] / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), data_dirs["empty"] / f"{name}.parquet")

    def run_job(name: str, dataset: str):
        result_df, plans = record_plans(JOBS[name], str(data_dirs[dataset]))
        return result_df.collect(), plans

    with plan_recorder(spark) as record_plans, ThreadPoolExecutor(6) as pool:
        return {
            (name, dataset): pool.submit(run_job, name, dataset)
            for name in JOBS
            for dataset in data_dirs
        }


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(runs, name):
    assert runs[name, "empty"].result()[0] == []


@pytest.mark.parametrize("name", get_package_queries("llm"))
def test_returns_one_result_per_row_or_id(runs, name):
    rows = [
        row for row in runs[name, "odd"].result()[0] if not row.asDict().get("piece")
    ]
    expected = (
        TABLES["documents"]["doc_id"] if name in ROW_LEVEL_QUERIES else range(1, 9)
    )
    assert Counter(row[0] for row in rows) == Counter(expected)


@pytest.mark.parametrize("name", sorted(get_package_queries("llm")))
def test_null_text_is_treated_as_empty(runs, name):
    ignored_columns = dict.fromkeys(
        ["doc_id", "page_id", "component_id", "slot", "sequence_id", "offset"]
    )
    rows = {
        row[0]: row.asDict() | ignored_columns for row in runs[name, "odd"].result()[0]
    }
    assert rows[1] == rows[2]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("prefix_tree_join", "n_links"),
        ("suffix_array_dedup", "n_removed"),
        ("bitmap_line_dedup", "n_dropped"),
    ],
)
def test_identical_text_counts_as_duplicate_only_across_ids(runs, name, column):
    counts = {row.doc_id: row[column] for row in runs[name, "odd"].result()[0]}
    assert counts[4] == 0 < counts[6]


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stages_keep_expected_documents_and_preserve_columns(runs, name):
    rows = runs[name, "odd"].result()[0]
    assert sorted(row.doc_id for row in rows) == EXPECTED_IDS_BY_STAGE[name]
    assert list(rows[0].asDict()) == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {value for row in rows for value in row[2:]} == {"extra"}


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_and_large_single_partition_sorts(runs, name):
    plans = runs[name, "odd"].result()[1]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|ExistingRDD", plans
    )
    assert get_global_sort_keys(plans) <= {"block"}
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (
        name not in JOBS_WITHOUT_PYTHON_UDFS
    )
