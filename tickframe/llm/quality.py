"""Document quality filtering: two fixed rules, then gradient-boosted trees on text statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.boosting import GradientBoostingTrainer, TreeEnsemble
from tickframe.llm.corpus import MAX_TRAINING_ROWS, sample_labels, select_texts
from tickframe.llm.words import Words, is_any_of, is_digit
from tickframe.runtime import limit_arrow_batches, repartition_scan

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_sentences",
)

# Model features as (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_sentences", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
)

_COUNTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in COUNTS)


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Run ``fit_quality_model`` and return each row's ``doc_id`` and ``quality_verdict`` fields.

    A null text is treated as empty and fails the rules. Every row is scored independently, even
    with a null or duplicate id. Empty input returns an empty result. Texts are never truncated,
    and other columns are ignored regardless of their names.
    """
    verdict = quality_verdict(
        F.col("text"), fit_quality_model(docs, labels, max_training_rows)
    )
    return (
        repartition_scan(select_texts(docs))
        .withColumn("verdict", verdict)
        .select("doc_id", "verdict.*")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
) -> TreeEnsemble:
    """Fit the model on at most ``max_training_rows`` documents with a 0/1 ``quality`` label.

    With no labelled documents every score is 0.5, so only the fixed rules reject documents.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = select_texts(docs)
    matched_labels = labels.select("doc_id", "quality").join(
        texts, "doc_id", "left_semi"
    )
    sample = F.broadcast(sample_labels(matched_labels, "quality", max_training_rows))
    with_counts = texts.join(sample, "doc_id").withColumn(
        "counts", text_statistics(F.col("text"))
    )
    deduplicated = with_counts.groupBy("doc_id", "label").agg(
        F.max("counts").alias("counts")
    )
    training_table = (
        deduplicated.select("doc_id", "label", "counts.*").toArrow().sort_by("doc_id")
    )
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return trainer.fit(
        _build_feature_matrix(training_table),
        training_table["label"].to_numpy(),
        monotonic_constraints,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct with the ``COUNTS`` of the full text, splitting words on whitespace.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any word
    8-gram that occurs more than once in the text, and ``n_doubled_words`` those that equal the
    previous word.
    """

    @F.arrow_udf(_COUNTS_SCHEMA)
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _count(texts).to_struct_array()

    return compute_statistics(F.coalesce(text, F.lit("")))


def quality_verdict(
    text: Column, model: TreeEnsemble, min_score: float = 0.5
) -> Column:
    """Return the ``text_statistics`` plus ``base_failed``, ``kept`` and ``quality_score``.

    The fixed rules reject texts that are too short or too repetitive. Any other text is kept if
    its model score is at least ``min_score``. The result is a column expression, so it can filter
    a corpus without a shuffle.
    """

    @F.arrow_udf(
        f"{_COUNTS_SCHEMA}, base_failed BOOLEAN, kept BOOLEAN, quality_score DOUBLE"
    )
    def compute_verdict(texts: pa.Array) -> pa.Array:
        counts = _count(texts)
        n_words = counts["n_words"].to_numpy()
        n_repeat_words = counts["n_repeat_words"].to_numpy()
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.probabilities(_build_feature_matrix(counts))
        return pa.StructArray.from_arrays(
            [
                *counts.columns,
                base_failed,
                ~base_failed & (scores >= min_score),
                scores,
            ],
            [*COUNTS, "base_failed", "kept", "quality_score"],
        )

    return compute_verdict(F.coalesce(text, F.lit("")))


def _build_feature_matrix(counts: pa.RecordBatch | pa.Table) -> np.ndarray:
    features = [
        np.asarray(counts[numerator])
        / (np.maximum(counts[denominator], 1) if denominator else 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.column_stack(features)


def _count(texts: pa.Array) -> pa.RecordBatch:
    count_batches = []
    for batch in arrays.slices([pa.record_batch({"text": texts})]):
        words = Words.split(batch["text"])
        counts = (
            _character_counts(words) | _word_counts(words) | _line_counts(batch["text"])
        )
        count_batches.append(pa.record_batch({name: counts[name] for name in COUNTS}))
    return pa.concat_batches(count_batches)


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    word_bytes = arrays.sum_segments(words.ends - words.starts, words.offsets)
    return {
        "word_chars": word_bytes - count_per_text(words.data & 0xC0 == 0x80),
        "n_symbols": count_per_text(is_any_of(words.data, SYMBOLS)),
        "n_capitals": count_per_text(words.data - np.uint8(ord("A")) < 26),
        "n_digits": count_per_text(is_digit(words.data)),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    per_text_hashes = words.hashes + words.owners.astype(np.uint64)
    ngram_starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = pd.Series(
        arrays.hash_windows(per_text_hashes, REPEAT_WINDOW)[ngram_starts]
    )
    is_repeated = np.zeros(len(per_text_hashes), bool)
    duplicate_starts = ngram_starts[ngram_hashes.duplicated(keep=False).to_numpy()]
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    is_doubled = np.ones(len(per_text_hashes), bool)
    is_doubled[arrays.find_run_starts(per_text_hashes)] = False
    ends_sentence = is_any_of(words.data[words.ends - 1], b".?")
    return {
        "n_words": words.counts,
        "n_repeat_words": arrays.sum_segments(is_repeated, words.offsets),
        "n_doubled_words": arrays.sum_segments(is_doubled, words.offsets),
        "n_sentences": arrays.sum_segments(ends_sentence, words.offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    line_codes = pc.dictionary_encode(lines).indices.to_numpy()[has_word]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | line_codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
