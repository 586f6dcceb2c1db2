"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are fake."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tickframe.llm import label_model, pii

MASKING_CASES = {
    "😀 Write to a.b@example.org.": "😀 Write to [EMAIL].",
    "From 203.0.113.7, not 1.2.3.999": "From [IP], not 1.2.3.999",
    "4111 1111 1111 1111 or 4111111111111112": "[CARD] or 4111111111111112",
    "Call +1 (212) 555-0142 or (212) 555-0199": "Call [PHONE] or [PHONE]",
    "It is jo [at] example [dot] com": "It is [EMAIL]",
    "Dear Maria Lopez, meet Dr Zork Blorp.": "Dear [NAME], meet Dr [NAME].",
    "It runs under the General Public License.": "It runs under the General Public License.",
    "We saw Zork Blorp there.": "We saw Zork Blorp there.",
    "Ship it to 12 Blorp Street, SSN 123-45-6789.": "Ship it to [ADDRESS], SSN [SSN].",
    'token = "0a1b2c3d4e5f60718293"': 'token = "[SECRET]"',
    "See commit 0a1b2c3d4e5f60718293 and order 100 200 3000": None,
}


def test_masks_spans_by_pii_type(corpus):
    rows = sorted(pii.redact_pii(corpus(enumerate(MASKING_CASES))).collect())
    assert [row.text for row in rows] == [
        masked or text for text, masked in MASKING_CASES.items()
    ]


def test_base_spans_match_reference_on_near_misses(corpus):
    rng = random.Random(7)
    fragments = [
        *"a@._-+ ()\n😀é0",
        "@b.c",
        "1.",
        "25",
        "256.",
        "00",
        "+49 ",
        "4111 1111",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
    ]
    rows = sorted(pii.detect_pii(corpus(enumerate(texts))).collect())
    actual = [[span[:3] for span in row.spans if span.is_base] for row in rows]
    assert actual == [brute_force.find_base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(
        brute_force.BASE_PATTERNS
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(corpus):
    long_runs = [
        "a" * 10**6 + " @ 1",
        "1 " * 10**5,
        "+1" + "(" * 10**5,
        "Ab " * 10**5,
        "1" * 10**6,
    ]
    texts = [*long_runs, "a@b" + ".c" * 10**5, "a@b.c " * 30_000]
    counts_df = pii.detect_pii(corpus(enumerate(texts))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert [count for _, count in sorted(counts_df.collect())] == [0] * len(
        long_runs
    ) + [1, 30_000]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.8, 0.65])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = label_model.estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)

    soft_labels = label_model.compute_posteriors(patterns, estimated)
    weights = label_model.fit_logistic(patterns, soft_labels, counts)
    assert weights == pytest.approx(np.log(estimated / (1 - estimated)), abs=1e-3)
