"""Tests for benchmark contamination detection. All questions and documents are synthetic."""

import random

import pytest

from tests.llm.prose import generate_text
from tests.support.builders import make_df
from tickframe.llm import decontamination

BENCHMARK_ITEMS = [
    (
        7,
        "Maria walks 3 km to the market and Tom walks 1,200.5 km further than she does. If Maria "
        "rests for 20 minutes on the way, how many km does Tom walk in total?",
    ),
    (8, "Name the largest moon orbiting there."),
    (9, "Say yes."),
    (10, None),
    (11, "Name the largest moon orbiting there."),
]
TEMPLATE = (
    "{0} walks 17 {2} to the market and {1} walks nine {2} further than she does. If {3} rests "
    "for 2 hours on the way, how many {4} does {1} walk in total?"
)
CASES = {
    "verbatim inside other text": (
        f"Homework for today: {BENCHMARK_ITEMS[0][1]} Good luck!",
        (7, False),
    ),
    "shouted, without punctuation": (
        BENCHMARK_ITEMS[0][1].upper().replace(" ", "!! "),
        (7, False),
    ),
    "a long excerpt": (" ".join(BENCHMARK_ITEMS[0][1].split()[4:19]), (7, False)),
    "other values": (
        TEMPLATE.format("Émile", "Wanjiru", "miles", "Émile", "miles"),
        (7, True),
    ),
    "one name for two people": (
        TEMPLATE.format("Ola", "Ola", "miles", "Ola", "miles"),
        None,
    ),
    "two names for one person": (
        TEMPLATE.format("Ola", "Kim", "miles", "Ben", "miles"),
        None,
    ),
    "units that disagree": (
        TEMPLATE.format("Ola", "Kim", "miles", "Ola", "liters"),
        None,
    ),
    "a common phrase": (
        "Every day she walks 3 km to the market and back home again.",
        None,
    ),
    "a short item whole": ("Quiz: name the largest moon orbiting there", (8, False)),
    "a mere phrase": ("Say yes.", None),
}


@pytest.fixture(scope="module", params=[1 << 20, 64], ids=["sieved", "sieve saturated"])
def verdicts(request, spark, corpus):
    docs = corpus(enumerate(text for text, _ in CASES.values()))
    benchmark = make_df(spark, "item_id BIGINT, text STRING", BENCHMARK_ITEMS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "_MAX_SIEVE_BITS", request.param)
        rows = decontamination.find_contamination(docs, benchmark).collect()
    return dict(zip(CASES, sorted(rows)))


@pytest.mark.parametrize("case", CASES)
def test_flags_only_contaminated_documents(verdicts, case):
    row = verdicts[case]
    assert (
        (row.item_id, row.changed_slots > 0) if row.contaminated else None
    ) == CASES[case][1]
    assert row.n_items == row.contaminated


def test_ngrams_do_not_cross_document_boundaries(spark, corpus):
    docs = corpus({1: "Name the largest", 2: "moon orbiting there."}).coalesce(1)
    benchmark = make_df(spark, "item_id BIGINT, text STRING", BENCHMARK_ITEMS)
    assert (
        decontamination.find_contamination(docs, benchmark)
        .filter("contaminated")
        .isEmpty()
    )


def test_shared_instruction_alone_is_not_contamination(spark, corpus):
    rng = random.Random(21)
    instruction = "Read the question below and pick the best answer."
    questions = [generate_text(rng, 2) for _ in range(40)]
    items = [
        (item_id, f"{instruction} {text}") for item_id, text in enumerate(questions)
    ]
    docs = corpus(enumerate([items[3][1], *[instruction] * 600]))
    benchmark = make_df(spark, "item_id BIGINT, text STRING", items)
    flagged = (
        decontamination.find_contamination(docs, benchmark)
        .filter("contaminated")
        .collect()
    )
    assert [(row.doc_id, row.item_id, row.n_items) for row in flagged] == [(0, 3, 1)]
