"""Represent documents as sets of word n-grams (shingles), each hashed to 64 bits."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tickframe.llm import arrays
from tickframe.llm.words import Words
from tickframe.runtime import limit_arrow_batches

_SHINGLE_SETS_SCHEMA = (
    "doc_id BIGINT, size BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
)


def build_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return the ``size`` and ``digest`` of each text's full shingle set, and sampled ``shingles``.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none. ``share`` is the sampling
    fraction. Sampling is by hash range, so a shingle is included either for every text that
    contains it or for none.
    """
    limit_arrow_batches(texts.sparkSession)
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    return texts.mapInArrow(
        partial(_shingle_batches, width, max_hash), _SHINGLE_SETS_SCHEMA
    )


def iter_sorted_shingles(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    window_hashes = arrays.hash_windows(words.hashes, width).view(np.int64)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            yield sorted_hashes[arrays.find_run_starts(sorted_hashes)]
        else:
            yield arrays.hash_windows(
                words.hashes[start:end], max(end - start, 1)
            ).view(np.int64)


def _shingle_batches(
    width: int, highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches):
        shingle_sets = list(
            iter_sorted_shingles(Words.split(pc.ascii_lower(batch["text"])), width)
        )
        samples = [
            shingles[: shingles.searchsorted(highest, "right")]
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "shingles": arrays.to_list_array(
                    np.concatenate(samples), list(map(len, samples))
                ),
            }
        )
