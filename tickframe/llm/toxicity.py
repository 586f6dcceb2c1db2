"""Lexicon-based toxicity scoring with fuzzy matching and context cues such as quotation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickframe.llm import arrays
from tickframe.llm.boosting import sigmoid
from tickframe.llm.corpus import select_texts
from tickframe.llm.lexicon import Term, normalize_spelling, split_words, build_trie
from tickframe.llm.words import WordCache, Words
from tickframe.runtime import repartition_scan

# Second-person, reported-speech and negation cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yourself u ur du dich dir dein tu toi vous eres tú usted".split()
)
REPORTED_SPEECH_WORDS = """
    said says wrote quoted quote called word term phrase slur insult means
    sagte schrieb nannte wort dit écrit mot dijo escribió palabra
""".split()
NEGATION_WORDS = "not never nicht kein jamais nunca".split()
QUOTATION_MARKS = '"“”„«»'

_SCORES_SCHEMA = (
    "doc_id BIGINT, score DOUBLE, n_terms BIGINT, n_misspelled BIGINT, n_quoted BIGINT"
)
_ADDRESSES = 1
_REPORTS = 2
_NEGATES = 4
_MISSPELLED = 8
_FLAG_BITS = 4
_BACKGROUND_PROBABILITY = 0.01


@dataclass(frozen=True)
class ContextWeights:
    """Base log-odds that a term is abusive, with adjustments for cues within ``window`` words."""

    window: int = 8
    plain: float = 3.0
    addressed: float = 1.0
    quoted: float = -4.5
    reported: float = -2.0
    negated: float = -2.0


def score_toxicity(
    docs: DataFrame, lexicon: Sequence[Term], context: ContextWeights = ContextWeights()
) -> DataFrame:
    """Compute each document's ``score``, the probability that it contains an abusive term.

    Words are matched to the nearest term by edit distance. Severity is weighted by ``context``, and
    only the highest-scoring occurrence of each term contributes. ``n_terms`` counts all matches,
    ``n_misspelled`` the inexact ones and ``n_quoted`` those inside quotation marks.

    Null or empty texts and texts without a match get the minimum score. Every row is scored
    independently, including rows with null or duplicate ids. Empty input returns an empty result.
    Texts are never truncated, and extra columns are ignored regardless of their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"terms": [tuple(t) for t in lexicon]}
    )
    return repartition_scan(select_texts(docs)).mapInArrow(
        partial(_score_batches, shared, context), _SCORES_SCHEMA
    )


class _LexiconTagger:
    """Tags each word with its 1-based term index in the high bits and flags in the low bits."""

    def __init__(self, terms: list[Term]):
        self.severities = np.array([(0.0, 0.0), *(term[1:] for term in terms)])
        self._trie = build_trie(terms)
        self._memo = WordCache()

    def tags(self, words: Words) -> np.ndarray:
        return self._memo.lookup(
            words.hashes, lambda misses: self._tag(words.strings(misses))
        )

    def _tag(self, words: pa.Array) -> np.ndarray:
        normalized = normalize_spelling(words)
        term_indices, edit_distances = self._trie.nearest(
            normalized.to_numpy(zero_copy_only=False)
        )
        tags = (term_indices + 1) << _FLAG_BITS | _MISSPELLED * (edit_distances > 0)
        for flag, cues in (
            (_ADDRESSES, SECOND_PERSON_WORDS),
            (_REPORTS, REPORTED_SPEECH_WORDS),
            (_NEGATES, NEGATION_WORDS),
        ):
            tags |= flag * np.asarray(pc.is_in(normalized, pa.array(cues)))
        return tags


def _score_batches(
    shared: Broadcast, context: ContextWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse the broadcast value across tasks, so storing the tagger there keeps its cache.
    if "reader" not in shared.value:
        shared.value["reader"] = _LexiconTagger(
            [Term(*term) for term in shared.value["terms"]]
        )
    tagger = shared.value["reader"]
    for batch in arrays.slices(batches):
        words = split_words(batch["text"])
        tags = tagger.tags(words)
        severities = tagger.severities.ravel()[tags >> _FLAG_BITS - 1]
        matches = np.flatnonzero(severities)
        doc_indices = words.owners[matches]
        log_odds, is_quoted = _context_log_odds(words, tags, matches, context)

        doc_terms, inverse = np.unique(
            doc_indices << 32 | tags[matches] >> _FLAG_BITS, return_inverse=True
        )
        max_scores = np.zeros(len(doc_terms))
        non_toxic_prob = np.full(batch.num_rows, 1 - _BACKGROUND_PROBABILITY)
        np.maximum.at(max_scores, inverse, severities[matches] * sigmoid(log_odds))
        np.multiply.at(non_toxic_prob, doc_terms >> 32, 1 - max_scores)
        count_per_doc = partial(np.bincount, minlength=batch.num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": 1 - non_toxic_prob,
                "n_terms": count_per_doc(doc_indices),
                "n_misspelled": count_per_doc(
                    doc_indices[tags[matches] & _MISSPELLED > 0]
                ),
                "n_quoted": count_per_doc(doc_indices[is_quoted]),
            }
        )


def _context_log_odds(
    words: Words, tags: np.ndarray, matches: np.ndarray, context: ContextWeights
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's log-odds of being abusive and whether it is quoted."""
    doc_indices = words.owners[matches]
    first_word = words.offsets[doc_indices]
    last_word = words.offsets[doc_indices + 1] - 1

    def has_nearby_cue(flag: int, before: int, after: int) -> np.ndarray:
        neighbors = matches + np.arange(-before, after + 1)[:, None]
        return (tags[neighbors.clip(first_word, last_word)] & flag).any(axis=0)

    # A match is quoted if its line has an odd number of quotes before it and at least one after.
    quotes = _find_char_positions(words.data, QUOTATION_MARKS)
    newlines = _find_char_positions(words.data, "\n")
    line = newlines.searchsorted(words.starts[matches])
    quote_offsets = quotes.searchsorted(np.append(0, newlines))
    quotes_before = quotes.searchsorted(words.starts[matches])
    is_quoted = ((quotes_before - quote_offsets[line]) % 2 == 1) & (
        quotes_before < quote_offsets[line + 1]
    )
    log_odds = (
        context.plain
        + context.quoted * is_quoted
        + context.addressed * has_nearby_cue(_ADDRESSES, context.window, context.window)
        + context.reported * has_nearby_cue(_REPORTS, context.window, context.window)
        + context.negated * has_nearby_cue(_NEGATES, 2, 0)
    )
    return log_odds, is_quoted


def _find_char_positions(data: np.ndarray, characters: str) -> np.ndarray:
    matches = []
    for character in characters:
        lead_byte, *continuation_bytes = character.encode()
        positions = np.flatnonzero(data == lead_byte)
        for offset, byte in enumerate(continuation_bytes, 1):
            positions = positions[data[positions + offset] == byte]
        matches.append(positions)
    return np.sort(np.concatenate(matches))
