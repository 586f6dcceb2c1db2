"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.prose import generate_text
from tests.support.builders import make_df
from tickframe.llm.levenshtein import LexiconTrie
from tickframe.llm.lexicon import learn_lexicon
from tickframe.llm.queries import TOXIC_SCORE
from tickframe.llm.toxicity import score_toxicity

TOXICITY_CASES = {
    "You are an IDIOT!!!": True,
    "what an idoit": True,
    "such a st*pid m0r0n": True,
    "That was a snorkwaffle thing to do.": True,
    "That was a snorkwafel thing to do.": True,
    'A stray " does not excuse it, you moron.': True,
    "filler " * 200_000 + "imbecile": True,
    'She wrote that the word "idiot" is rude.': False,
    "Er sagte „moron“ dazu.": False,
    "That idiom is a stupor in a ditch.": False,
    "The cretan coast is warm.": False,
}


@pytest.fixture(scope="module")
def scores(spark, corpus):
    """Score each case with a lexicon trained on one new toxic word and one harmless fuzzy match."""
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 2)} {'cretan' if n % 5 else 'snorkwaffle'}"
        for n in range(100)
    ]
    labels_df = make_df(
        spark, "doc_id BIGINT, toxic INT", [(n, int(n % 5 == 0)) for n in range(100)]
    )
    lexicon = learn_lexicon(corpus(enumerate(texts)), labels_df)
    rows = score_toxicity(corpus(enumerate(TOXICITY_CASES)), lexicon).collect()
    return dict(zip(TOXICITY_CASES, sorted(rows)))


@pytest.mark.parametrize("text", TOXICITY_CASES, ids=lambda text: text[-30:])
def test_classifies_toxicity(scores, text):
    assert 0 < scores[text].score < 1
    assert (scores[text].score >= TOXIC_SCORE) == TOXICITY_CASES[text]


def test_counts_fuzzy_and_quoted_matches_separately(scores):
    assert scores["what an idoit"][2:] == (1, 1, 0)
    assert scores['She wrote that the word "idiot" is rude.'][2:] == (1, 0, 1)


def test_lexicon_learns_no_toxic_terms_from_near_duplicates_of_one_text(spark, corpus):
    rng = random.Random(17)
    duplicated_text = generate_text(rng, 20)
    texts = [
        f"{duplicated_text} {n}" if n < 20 else generate_text(rng, 2)
        for n in range(200)
    ]
    labels_df = make_df(
        spark, "doc_id BIGINT, toxic INT", [(n, int(n < 20)) for n in range(200)]
    )
    lexicon = learn_lexicon(corpus(enumerate(texts)), labels_df, listed=[])
    assert [term for term in lexicon if term.severity] == []


def test_trie_finds_nearest_term_within_per_term_edit_distance():
    rng = random.Random(10)
    terms = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(30)}
    )
    terms.append("ab" * 14)
    max_edits = [rng.randint(0, 2) for _ in terms[1:]] + [2]
    words = ["".join(rng.choices("ab😀c", k=rng.randrange(10))) for _ in range(600)]
    words += ["ab" * 15, "ab" * 16, "ba" * 14]

    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = (
            (brute_force.edit_distance(word, term), n) for n, term in enumerate(terms)
        )
        return min(
            (pair for pair in distances if pair[0] <= max_edits[pair[1]]),
            default=(3, -1),
        )

    term_indices, edit_distances = LexiconTrie(terms, max_edits).nearest(words)
    assert list(zip(edit_distances, term_indices)) == [
        find_nearest_term(word) for word in words
    ]
