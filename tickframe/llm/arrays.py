"""Array helpers for the steps that work on Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)

_SLICE_BYTES = 1 << 20
_LONG_RANGE_THRESHOLD = 256


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about a megabyte of ``column``, to keep work arrays small."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).to_numpy()
            parts = counts_to_offsets(sizes)[:-1] // _SLICE_BYTES
            for start, end in pairwise([*find_run_starts(parts), batch.num_rows]):
                yield batch.slice(start, end - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of an array, and the offsets that bound each of them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists of an array, and the offsets that bound each list."""
    offsets = values.offsets.to_numpy().astype(np.int64)
    return values.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of ``values`` as Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of the memory of ``data`` as Arrow values of so many bytes."""
    offsets = pa.py_buffer(counts_to_offsets(sizes).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The given ranges of bytes as Arrow binary values."""
    return to_binary_array(data[expand_ranges(starts, ends - starts)], ends - starts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of the given lengths start, followed by where the last ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch of whole numbers or booleans, empty stretches included."""
    return np.diff(counts_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes of all ranges, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each byte of the memory of ``data``, the eight bytes from there on as one number."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray((data.nbytes + 1,), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    eights = sliding_uint64_view(data)
    sizes = ends - starts
    head = eights[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(head + (sizes + 1).astype(np.uint64) * GOLDEN_RATIO)
    pending = np.flatnonzero((sizes > 8) & (sizes <= _LONG_RANGE_THRESHOLD))
    done = 8
    while pending.size:
        left = sizes[pending] - done
        part = eights[starts[pending] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[pending] = mix64(hashes[pending] ^ part)
        pending, done = pending[left > 8], done + 8
    for index in np.flatnonzero(sizes > _LONG_RANGE_THRESHOLD):
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_strings(values: pa.Array) -> np.ndarray:
    """The ``hash_ranges`` of each string of an array."""
    data, offsets = flatten_strings(values)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[step : step + count]
    return mix64(combined)
