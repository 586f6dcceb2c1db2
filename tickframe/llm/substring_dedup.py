"""Exact substring deduplication across a corpus, using sharded suffix arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.anchors import group_windows_by_anchor
from tickframe.llm.corpus import deduplicate_by_id, select_texts
from tickframe.llm.partitioning import salted_join
from tickframe.llm.suffix_array import permuted_lcp, build_suffix_array
from tickframe.runtime import (
    Materializer,
    materialize,
    repartition_by_keys,
    scratch_tables,
    repartition_scan,
)

_PASSAGES_SCHEMA = "offset BIGINT, size BIGINT, home BIGINT, digest BINARY, data BINARY"
_SPANS_SCHEMA = "digest BINARY, start BIGINT, end BIGINT"
_PASSAGES_PER_SHARD = 32


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross document boundaries. All occurrences are removed, including the first. The result
    has each document's ``n_bytes``, its maximal removed ``spans`` (``start`` and exclusive ``end``)
    and the remaining bytes in ``kept``.

    Passages that could contain the same substring are routed to the same shard, so duplicates are
    found across the whole corpus while no suffix array covers much more than ``shard_bytes``.

    Null text is treated as empty. Rows with a null id are dropped and duplicate ids are reduced to
    one row, as in ``deduplicate_by_id``. Empty input produces an empty result. Texts are never
    truncated, and other columns are ignored and cannot cause name collisions.
    """
    texts = deduplicate_by_id(select_texts(docs)).select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("data")
    )
    anchor_lengths = sorted({max(1, length // 3), max(1, 4 * length // 5), length})
    with scratch_tables(docs.sparkSession) as store:
        raw_spans_df = _DuplicateSpanFinder(length, shard_bytes, store).spans(
            repartition_scan(texts), anchor_lengths, by_document=True
        )
        spans_df = materialize(_merge_spans(raw_spans_df), "repeats")

    removed_spans = F.coalesce("spans", F.array()).alias("spans")
    gap_starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    gap_ends = F.concat(F.col("spans.start"), F.array("n_bytes"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substr("data", start + 1, end - start),
    )
    return (
        texts.join(spans_df, "id", "left")
        .select(
            "id", "data", F.length("data").cast("long").alias("n_bytes"), removed_spans
        )
        .withColumn("kept", F.array_join(gaps.cast("array<string>"), "").cast("binary"))
        .select(F.col("id").alias("doc_id"), "n_bytes", "spans", "kept")
    )


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    length: int
    shard_bytes: int
    store: Materializer

    def spans(
        self, texts: DataFrame, anchor_lengths: Sequence[int], by_document: bool
    ) -> DataFrame:
        """Return the ``id``, ``start`` and ``end`` of duplicate spans, which may overlap.

        Passages with the same partition key (``home``) are searched together, and identical
        passages are searched only once. A group that exceeds the shard size is searched
        recursively with longer anchors, which fewer passages share. The longest anchor is the
        whole window, so the recursion ends with one distinct passage per key.
        """
        store, (anchor_length, *longer_lengths) = self.store, anchor_lengths
        passages_df = store(self._passages(texts, anchor_length, by_document))
        counts_df = store(
            passages_df.groupBy("digest", "home", "size").agg(
                F.count("*").alias("copies")
            )
        )
        key_sizes_df = counts_df.groupBy("home").agg(F.sum("size").alias("load"))
        skewed_keys_df = store(
            key_sizes_df.filter(
                F.lit(bool(longer_lengths)) & (F.col("load") > self.shard_bytes)
            )
        )

        contents_df = passages_df.select("home", "digest", "data")
        shards_df = repartition_by_keys(
            contents_df.join(skewed_keys_df, "home", "left_anti").distinct(), "home"
        )
        search_fn = partial(_search_batches, self.length, self.shard_bytes // 4)
        passage_spans_df = store(
            shards_df.sortWithinPartitions("home").mapInArrow(search_fn, _SPANS_SCHEMA)
        )
        if not skewed_keys_df.isEmpty():
            skewed_df = (
                contents_df.join(skewed_keys_df, "home", "left_semi")
                .select("digest", "data")
                .distinct()
            )
            passage_spans_df = passage_spans_df.union(
                self.spans(store(skewed_df.toDF("id", "data")), longer_lengths, False)
            )

        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))
        )
        partial_spans = F.collect_list(F.struct("start", "end")).alias("parts")
        spans = (
            F.when(F.col("copies") > 1, full_span)
            .otherwise(F.col("parts"))
            .alias("spans")
        )
        duplicates_df = counts_df.join(
            passage_spans_df.groupBy("digest").agg(partial_spans), "digest", "left"
        )
        duplicates_df = store(duplicates_df.select("digest", "copies", spans).dropna())
        occurrences_df = passages_df.select("digest", "id", "offset")
        joined_df = salted_join(
            occurrences_df, duplicates_df, "digest", "copies", ["id", "offset"]
        )
        return joined_df.select("id", "offset", F.inline("spans")).select(
            "id",
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )

    def _passages(
        self, texts: DataFrame, anchor_length: int, by_document: bool
    ) -> DataFrame:
        """Extract the windows whose anchor repeats, since only those can be duplicates.

        The partition key (``home``) is the anchor's key or, if ``by_document`` is set, the lowest
        id of the documents that contain the anchor. The latter co-locates the windows of near
        duplicates, so overlapping windows can share their bytes in one passage.
        """
        windows_df = group_windows_by_anchor(texts, self.length, anchor_length)
        partition_key = F.min("id" if by_document else "key").alias("home")
        repeated_anchors_df = (
            windows_df.groupBy("key")
            .agg(F.count("*").alias("rows"), partition_key)
            .filter("rows > 1")
        )
        candidates_df = (
            salted_join(
                windows_df,
                self.store(repeated_anchors_df),
                "key",
                "rows",
                ["id", "first"],
            )
            .groupBy("id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("first", "windows", "home"))
                ).alias("wanted")
            )
        )
        schema = f"id {texts.schema['id'].dataType.simpleString()}, {_PASSAGES_SCHEMA}"
        extract_fn = partial(
            _extract_passage_batches,
            self.length,
            max(1, self.shard_bytes // _PASSAGES_PER_SHARD),
        )
        return texts.join(self.store(candidates_df), "id").mapInArrow(
            extract_fn, schema
        )


def _extract_passage_batches(
    length: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive windows that share a ``home`` into passages up to ~``longest`` bytes."""
    for batch in arrays.slices(batches, "data"):
        data, offsets = arrays.flatten_strings(batch["data"])
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        doc_offsets, window_counts, partition_keys = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        starts = offsets[row_indices] + doc_offsets
        extends_previous = (starts[1:] == (starts + window_counts)[:-1]) & (
            np.diff(doc_offsets // longest) == 0
        )
        extends_previous &= (partition_keys[1:] == partition_keys[:-1]) & (
            row_indices[1:] == row_indices[:-1]
        )
        first_indices = np.flatnonzero(np.append(True, ~extends_previous))
        ends = np.maximum.reduceat(starts + window_counts, first_indices) + length - 1
        passages = [
            data[start:end].tobytes() for start, end in zip(starts[first_indices], ends)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices[first_indices]),
                "offset": doc_offsets[first_indices].astype(np.int64),
                "size": ends - starts[first_indices],
                "home": partition_keys[first_indices],
                "digest": [xxhash.xxh3_128_digest(passage) for passage in passages],
                "data": passages,
            }
        )


def _search_batches(
    length: int, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer whole ``home`` groups until a shard reaches ``min_bytes``, then search the shard."""
    rows = (
        row for batch in arrays.slices(batches, "data") for row in batch.to_pylist()
    )
    shard, buffered_bytes = [], 0
    for _, group in groupby(rows, key=lambda row: row["home"]):
        for passage in group:
            shard.append(passage)
            buffered_bytes += len(passage["data"])
        if buffered_bytes >= min_bytes:
            yield _search_shard(pa.RecordBatch.from_pylist(shard), length)
            shard, buffered_bytes = [], 0
    if shard:
        yield _search_shard(pa.RecordBatch.from_pylist(shard), length)


def _search_shard(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the duplicate spans within one shard.

    Suffixes with a common prefix are adjacent in the suffix array. A window is a duplicate if at
    least two of its occurrences do not cross a passage boundary.
    """
    data, offsets = arrays.flatten_strings(passages["data"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum((permuted_lcp(data, suffix_array) < length)[suffix_array])
    fits_in_passage = (
        np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets))
    )[suffix_array]
    suffix_array = suffix_array[fits_in_passage]
    group_ids = group_ids[fits_in_passage]
    starts = np.sort(suffix_array[np.bincount(group_ids)[group_ids] > 1])
    first_indices = np.flatnonzero(np.diff(starts, prepend=-length) >= length)
    last_indices = np.append(first_indices, len(starts))[1:] - 1
    passage_indices = offsets.searchsorted(starts[first_indices], "right") - 1
    return pa.record_batch(
        {
            "digest": passages["digest"].take(passage_indices),
            "start": starts[first_indices] - offsets[passage_indices],
            "end": starts[last_indices] + length - offsets[passage_indices],
        }
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array for each ``id``."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = spans_df.withColumn(
        "opens", F.col("start") > prev_max_end
    ).withColumn(
        "number",
        F.count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged_df = numbered_df.groupBy("id", "number").agg(span)
    return merged_df.groupBy("id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
