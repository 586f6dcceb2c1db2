"""Detect benchmark questions in documents, verbatim or with changed numbers, names and units."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.corpus import deduplicate_by_id, select_texts
from tickframe.llm.partitioning import salted_join
from tickframe.llm.templates import KIND_BITS, NAME, UNIT, Templates
from tickframe.llm.words import WordCache
from tickframe.runtime import (
    Materializer,
    limit_arrow_batches,
    materialize,
    scratch_tables,
    repartition_scan,
)

_WINDOWS = (
    "id BIGINT, n_tokens BIGINT, position BIGINT, hash BIGINT, tokens ARRAY<BIGINT>"
)
_SIEVE_BITS_PER_WINDOW = 1024
_MAX_SIEVE_BITS = 1 << 29


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Check every document for overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Both inputs are split into windows of ``width`` tokens, in verbatim and template form, and
    joined on the window hash. Matches with the same position offset form an alignment. It is
    consistent if its name and unit substitutions are one-to-one; numbers may change freely. A
    consistent alignment counts all its tokens, an inconsistent one only those in verbatim windows.

    A document is ``contaminated`` if an alignment matches at least ``min_tokens`` tokens or 80% of
    the item. The result also has ``n_items`` and, for the longest alignment, ``item_id`` (the
    smallest on ties), ``matched_tokens`` and ``changed_slots``, which is 0 for a verbatim leak.

    Items shorter than a window must match in full, and items under ``min_item_tokens`` tokens are
    ignored as too generic. Items are deduplicated by text, keeping the smallest id. Null texts are
    treated as empty. Null document ids are dropped and duplicate ids count once, as in
    ``deduplicate_by_id``. Either table may be empty. Texts are never truncated, and extra columns
    are ignored regardless of their names.
    """
    limit_arrow_batches(docs.sparkSession)
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_texts(docs))
    unique_items = (
        benchmark.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id"))
    )
    with scratch_tables(spark) as store:
        items = store(
            unique_items.toDF("text", "item_id").withColumn("id", F.xxhash64("text"))
        )
        extract_windows = partial(
            _window_batches, range(min(min_item_tokens, width), width + 1), None
        )
        item_windows = items.select("id", "text").mapInArrow(extract_windows, _WINDOWS)
        is_max_width = F.size("tokens") == F.least("n_tokens", F.lit(width))
        item_windows = store(
            item_windows.filter(is_max_width).join(items.drop("text"), "id")
        )

        widths = item_windows.agg(F.collect_set(F.size("tokens"))).first()[0]
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_windows))
        probe_windows = partial(_window_batches, widths, bloom_filter)
        doc_windows = store(
            repartition_scan(texts)
            .toDF("id", "text")
            .mapInArrow(probe_windows, _WINDOWS)
        )

        leaks = _aggregate_alignments(
            _join_windows(doc_windows, item_windows, store)
        ).filter(
            (F.col("matched_tokens") >= min_tokens)
            | F.expr("5 * matched_tokens >= 4 * n_tokens")
        )
        return materialize(
            _summarize_by_document(texts.select("doc_id"), leaks), "contamination"
        )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter (at most 64 MB) of window hashes to prune rows before the join.

    An oversized benchmark raises the false positive rate but does not change the result.
    """
    num_bits = min(
        _MAX_SIEVE_BITS, _SIEVE_BITS_PER_WINDOW << windows.count().bit_length()
    )
    by_word_index = windows.groupBy(
        F.expr(f"shiftright(hash & {num_bits - 1}, 6)").alias("index")
    )
    table = by_word_index.agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("word")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[table["index"].to_numpy()] = table["word"].to_numpy()
    return bloom_filter


def _window_batches(
    widths: Sequence[int], sieve: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_cache = WordCache(bits=20)
    for batch in arrays.slices(batches):
        templates = Templates.of(batch["text"], word_cache)
        words = templates.words
        for width in widths:
            variants = templates.verbatim_windows(width), templates.template_windows(
                width
            )
            starts, hashes = (
                np.concatenate(parts).view(np.int64) for parts in zip(*variants)
            )
            if sieve is not None:
                filter_words = sieve.value[(hashes >> 6) & (len(sieve.value) - 1)]
                hits = np.flatnonzero((filter_words >> (hashes & 63)) & 1)
                starts, hashes = starts[hits], hashes[hits]
            row_indices = words.owners[starts]
            tokens = templates.values[starts[:, None] + np.arange(width)]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "n_tokens": words.counts[row_indices],
                    "position": starts - words.offsets[row_indices],
                    "hash": hashes,
                    "tokens": arrays.to_list_array(
                        tokens.ravel(), np.full(len(starts), width)
                    ),
                }
            )


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, store: Materializer
) -> DataFrame:
    """Join windows on their hash, salting to handle skew from questions found in many documents.

    Many items may also share a window, such as an instruction, so they are kept as separate rows.
    """
    renames = {"id": "doc_id", "position": "doc_position", "tokens": "doc_tokens"}
    probes = doc_windows.drop("n_tokens").withColumnsRenamed(renames)
    hash_counts = store(probes.groupBy("hash").count())
    return salted_join(
        probes, hash_counts, "hash", "count", ["doc_id", "doc_position"], item_windows
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate to one row per document, item and shift; group size is bounded by item length."""

    def is_same_word(left: Column, right: Column) -> Column:
        return left.bitwiseOR(KIND_BITS) == right.bitwiseOR(KIND_BITS)

    def distinct_count(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    alignment_keys = ["doc_id", "id", "item_id", "n_tokens", "shift"]
    tokens = (
        matches.withColumn("shift", F.col("doc_position") - F.col("position"))
        .withColumn(
            "verbatim", F.array_min(F.zip_with("tokens", "doc_tokens", is_same_word))
        )
        .select("*", F.posexplode("tokens").alias("step", "asked"))
        .withColumn("found", F.col("doc_tokens")[F.col("step")])
    )

    token_position = F.col("position") + F.col("step")
    is_name_or_unit = F.col("asked").bitwiseAND(KIND_BITS).isin(NAME, UNIT)
    binding = F.struct("asked", F.col("found").bitwiseOR(KIND_BITS).alias("found"))
    is_changed = ~is_same_word(F.col("asked"), F.col("found"))
    alignments = tokens.groupBy(*alignment_keys).agg(
        F.size(F.collect_set(token_position)).alias("all_tokens"),
        F.size(F.collect_set(F.when(F.col("verbatim"), token_position))).alias(
            "verbatim_tokens"
        ),
        F.size(F.collect_set(F.when(is_changed, token_position))).alias("changed"),
        F.collect_set(F.when(is_name_or_unit, binding)).alias("bindings"),
    )
    is_consistent = F.size("bindings") == F.least(
        distinct_count(F.col("bindings.asked")), distinct_count(F.col("bindings.found"))
    )
    matched_tokens = F.when(is_consistent, F.col("all_tokens")).otherwise(
        F.col("verbatim_tokens")
    )
    changed_slots = F.when(is_consistent, F.col("changed")).otherwise(0)
    return alignments.select(
        *alignment_keys,
        matched_tokens.alias("matched_tokens"),
        changed_slots.alias("changed_slots"),
    )


def _summarize_by_document(ids: DataFrame, leaks: DataFrame) -> DataFrame:
    sort_key = F.struct(
        -F.col("matched_tokens"), "item_id", "changed_slots", "matched_tokens"
    )
    doc_summary = leaks.groupBy("doc_id").agg(
        F.count_distinct("id").alias("n_items"), F.min(sort_key).alias("longest")
    )
    count_cols = ("n_items", "longest.matched_tokens", "longest.changed_slots")
    return ids.join(doc_summary, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "longest.item_id",
        *(
            F.coalesce(name, F.lit(0)).cast("long").alias(name.split(".")[-1])
            for name in count_cols
        ),
    )
