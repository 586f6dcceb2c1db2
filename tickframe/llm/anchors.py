"""Minimizer-based keys for matching identical byte windows, with far fewer rows than windows.

Each window's anchor (minimizer) depends only on its content: it is the substring whose leading
bytes have the lowest hash. Identical windows have identical anchors, and adjacent windows usually
share one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm import arrays

_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(2**32 - 1)


def group_windows_by_anchor(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Group the windows of ``length`` bytes in each row's ``data`` by anchors of ``anchor`` bytes.

    Each output row is a run of consecutive windows sharing an anchor, with the input ``id``, the
    anchor hash (``key``), the offset of the first window (``first``) and the window count
    (``windows``). Every window belongs to exactly one row.
    """
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key BIGINT, first INT, windows INT"
    return texts.mapInArrow(partial(_anchor_batches, length, anchor), schema)


def _anchor_batches(
    length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "data"):
        data, offsets = arrays.flatten_strings(batch["data"])
        if len(data) < length:
            continue
        change_points, anchor_offsets = map(
            np.concatenate, zip(*_find_anchor_changes(data, length, anchor))
        )
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([change_points, offsets, window_ends]))
        bounds = bounds[arrays.find_run_starts(bounds)]
        row_indices = offsets.searchsorted(bounds[:-1], "right") - 1
        valid_runs = np.flatnonzero(bounds[:-1] < window_ends[row_indices])
        starts = anchor_offsets[
            change_points.searchsorted(bounds[valid_runs], "right") - 1
        ]
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices[valid_runs]),
                "key": arrays.hash_ranges(data, starts, starts + anchor).view(np.int64),
                "first": (bounds[valid_runs] - offsets[row_indices[valid_runs]]).astype(
                    np.int32
                ),
                "windows": np.diff(bounds)[valid_runs].astype(np.int32),
            }
        )


def _find_anchor_changes(data: np.ndarray, length: int, anchor: int) -> Iterator[tuple]:
    """Yield, per block, the window offsets where the anchor changes and the new anchor offsets."""
    words = arrays.sliding_uint64_view(data)
    num_candidates = length - anchor + 1
    prev_anchor_offset = -1
    for start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        end = min(start + _BLOCK_SIZE + num_candidates - 1, len(data) - anchor + 1)
        ranks = (
            words[start:end] & arrays.LOW_BYTE_MASKS[min(anchor, 8)]
        ) * arrays.GOLDEN_RATIO
        ranks &= ~_POSITION_MASK
        ranks |= np.arange(start, end, dtype=np.uint64)
        anchor_offsets = (
            _sliding_minimum(ranks, num_candidates) & _POSITION_MASK
        ).view(np.int64)
        change_points = arrays.find_run_starts(anchor_offsets)[
            int(anchor_offsets[0] == prev_anchor_offset) :
        ]
        prev_anchor_offset = anchor_offsets[-1]
        yield start + change_points, anchor_offsets[change_points]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
