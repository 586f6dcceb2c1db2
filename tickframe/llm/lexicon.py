"""Toxicity lexicon: a short seed list, extended with terms learned from labelled texts."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.corpus import MAX_TRAINING_ROWS, sample_labels, select_texts
from tickframe.llm.levenshtein import MAX_TERM_LENGTH, LexiconTrie
from tickframe.llm.shingles import iter_sorted_shingles
from tickframe.llm.words import Words, is_any_of, is_alphanumeric
from tickframe.operators.dedup import deduplicate_keep_last
from tickframe.runtime import scratch_tables

# Common English insults.
INSULTS = """
    asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass moron scumbag stupid
""".split()

# Benign words that are a single edit away from an insult.
BENIGN_WORDS = "batch birch boron botch butch ditch hitch idiom itch maroon mormon pitch witch".split()

# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

_SEED_TERM_SEVERITY = 0.8
_MISSPELLING_DISCOUNT = 0.7
_PRIOR_DOCUMENTS = 2
_CONFIDENCE_Z = 2.2
_FREQUENT_WORD_MIN_DOCUMENTS = 3
_FAMILY_SHINGLE_WIDTH = 3


class Term(NamedTuple):
    """A word and the probabilities that an exact or a misspelled match makes a text toxic."""

    text: str
    severity: float
    misspelled: float

    @property
    def max_edits(self) -> int:
        """Edit distance limit: 1 from five characters, 2 from nine; 0 if shorter or exact-only."""
        return (len(self.text) >= 5) + (len(self.text) >= 9) if self.misspelled else 0


def build_trie(terms: Sequence[Term]) -> LexiconTrie:
    """Build a trie that reports matches by their index in ``terms``."""
    return LexiconTrie(
        [term.text for term in terms], [term.max_edits for term in terms]
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize into alphanumeric runs, keeping a single masking character inside a word."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        in_word = is_alphanumeric(data)
        in_word[1:-1] |= in_word[:-2] & is_any_of(data[1:-1], b"*@$!") & in_word[2:]
        return in_word

    return Words.split(texts, is_word_byte)


def normalize_spelling(words: pa.Array) -> pa.Array:
    """Lowercase words and map leetspeak characters to letters using ``LEETSPEAK_TABLE``."""
    data, offsets = arrays.flatten_strings(pc.utf8_lower(words))
    return arrays.to_binary_array(
        data.tobytes().translate(LEETSPEAK_TABLE), np.diff(offsets)
    ).view(pa.utf8())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    listed: Iterable[str] = INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 5_000,
) -> list[Term]:
    """Score the ``listed`` terms and learn more from up to ``max_training_rows`` labelled texts.

    A word is added if, with high confidence, most texts containing it are ``toxic``; the top
    ``max_terms`` by Wilson lower bound are kept. The labels are also used to score each term's
    misspellings and to identify those that are ordinary words, up to ``max_terms`` of which are
    added as exact-match entries.

    Texts are deduplicated by minimum shingle hash and label; otherwise every rare word in a heavily
    duplicated text would look toxic. Null labels are skipped, and without labels no terms are learned.
    """
    sample = F.broadcast(sample_labels(labels, "toxic", max_training_rows))
    with scratch_tables(docs.sparkSession) as store:
        labelled = select_texts(docs).join(sample, "doc_id")
        with_family = labelled.mapInArrow(
            _family_batches, f"{labelled.schema.toDDL()}, family BIGINT"
        )
        texts = store(
            deduplicate_keep_last(with_family, ["family", "label"], ["doc_id", "text"])
        )
        base_rate = texts.agg(
            F.count_if(F.col("label") == 1) / (F.count("*") + 1)
        ).first()[0]
        word_counts = texts.mapInArrow(
            _word_count_batches, "word STRING, texts BIGINT, toxic BIGINT"
        )
        vocabulary = store(word_counts.groupBy("word").sum().toDF(*word_counts.columns))
        terms = _select_toxic_terms(vocabulary, list(listed), base_rate, max_terms)
        match_terms = partial(_nearest_term_batches, build_trie(terms))
        fuzzy_matches = vocabulary.mapInArrow(
            match_terms, f"{vocabulary.schema.toDDL()}, term BIGINT"
        )
        return _score_misspellings(terms, store(fuzzy_matches), base_rate, max_terms)


def _estimate_severity(
    toxic_count: float, text_count: float, prior: float, base_rate: float
) -> float:
    """Estimate the toxic rate of a word's texts in excess of chance, smoothed towards ``prior``."""
    chance_count = base_rate * text_count + math.sqrt(
        base_rate * (text_count - toxic_count)
    )
    excess = (toxic_count - chance_count) / (1 - base_rate)
    return max(
        0.0, (excess + _PRIOR_DOCUMENTS * prior) / (text_count + _PRIOR_DOCUMENTS)
    )


def _wilson_lower_bound() -> Column:
    """Return the lower bound of the Wilson score interval for the toxic rate of a word's texts."""
    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    z = _CONFIDENCE_Z
    margin = z * F.sqrt(
        toxic_count * (text_count - toxic_count) / text_count + z * z / 4
    )
    return (toxic_count + z * z / 2 - margin) / (text_count + z * z)


def _select_toxic_terms(
    vocabulary: DataFrame, listed: list[str], base_rate: float, max_terms: int
) -> list[Term]:
    listed = normalize_spelling(pa.array(listed, pa.utf8())).to_pylist()
    toxic_words = vocabulary.filter(
        _wilson_lower_bound() > max(0.5, 2 * base_rate - base_rate**2)
    )
    top_words = toxic_words.orderBy(_wilson_lower_bound().desc(), "word").limit(
        max_terms
    )
    rows = top_words.union(vocabulary.filter(F.col("word").isin(listed))).collect()
    counts_by_word = dict.fromkeys(listed, (0, 0)) | {
        row.word: (row.toxic, row.texts) for row in rows
    }
    severities = {
        word: _estimate_severity(
            *counts, _SEED_TERM_SEVERITY * (word in listed), base_rate
        )
        for word, counts in counts_by_word.items()
    }
    ranked = sorted(severities.items(), key=lambda entry: (-entry[1], entry[0]))
    return [
        Term(word, severity, _MISSPELLING_DISCOUNT * severity)
        for word, severity in ranked
    ]


def _score_misspellings(
    terms: list[Term], fuzzy_matches: DataFrame, base_rate: float, max_terms: int
) -> list[Term]:
    """Score unseen misspellings from pooled fuzzy matches, and frequent matches individually."""
    is_frequent = F.col("texts") >= _FREQUENT_WORD_MIN_DOCUMENTS
    pooled = fuzzy_matches.groupBy("term").agg(
        F.sum(F.col("toxic") / F.col("texts")), F.count("*")
    )
    counts_by_term = {index: counts for index, *counts in pooled.collect()}
    scored_terms = [
        term._replace(
            misspelled=_estimate_severity(
                *counts_by_term.get(index, (0, 0)), term.misspelled, base_rate
            )
        )
        for index, term in enumerate(terms)
    ]
    excess_rate = F.greatest(
        (_wilson_lower_bound() - base_rate) / (1 - base_rate), F.lit(0.0)
    )
    frequent_words = (
        fuzzy_matches.filter(is_frequent)
        .orderBy(F.desc("texts"), "word")
        .limit(max_terms)
    )
    overrides = dict.fromkeys(BENIGN_WORDS, 0.0) | dict(
        frequent_words.select("word", excess_rate).collect()
    )
    existing = {term.text for term in terms}
    return scored_terms + [
        Term(word, severity, 0.0)
        for word, severity in overrides.items()
        if word not in existing
    ]


def _family_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches):
        shingle_sets = iter_sorted_shingles(
            Words.split(batch["text"]), _FAMILY_SHINGLE_WIDTH
        )
        yield batch.append_column(
            "family", pa.array([shingles[:1].sum() for shingles in shingle_sets])
        )


def _word_count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch slice, overall and among toxic texts."""
    for batch in arrays.slices(batches):
        words = split_words(batch["text"])
        encoded = pc.dictionary_encode(normalize_spelling(words.strings(slice(None))))
        pairs = np.sort(words.owners << 32 | encoded.indices.to_numpy())
        row_indices, word_ids = np.divmod(pairs[arrays.find_run_starts(pairs)], 2**32)
        toxic_counts = np.bincount(
            word_ids, batch["label"].to_numpy()[row_indices]
        ).astype(np.int64)
        counts = {
            "word": encoded.dictionary,
            "texts": np.bincount(word_ids),
            "toxic": toxic_counts,
        }
        within_max_length = pc.less_equal(
            pc.utf8_length(encoded.dictionary), MAX_TERM_LENGTH
        )
        yield pa.record_batch(counts).filter(within_max_length)


def _nearest_term_batches(
    trie: LexiconTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_indices, edits = trie.nearest(batch["word"].to_numpy(zero_copy_only=False))
        yield batch.append_column("term", pa.array(term_indices)).filter(
            (term_indices >= 0) & (edits > 0)
        )
