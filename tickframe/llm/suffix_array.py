"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

import numpy as np

from tickframe.llm import arrays

_EMPTY_SLOT = -1
_MIN_BLOCK, _MAX_BLOCK = 48, 1 << 15
_SCALAR_STEPS = 128
_WORDS_PER_PASS = 1 << 14


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the permuted longest common prefix (PLCP) array, indexed by text position.

    Each value is the number of bytes a suffix shares with its predecessor in ``suffix_array``. If
    both suffixes are preceded by the same byte, it equals the previous position's value minus one.
    Only the remaining, irreducible values need a direct comparison (Karkkainen, Manzini and
    Puglisi, 2009).
    """
    size, positions = len(data), np.arange(len(data))
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = np.ones(size, bool)
    is_consecutive = (predecessors[1:] == predecessors[:-1] + 1) & (
        predecessors[1:] < size
    )
    is_irreducible[1:] = ~(
        is_consecutive & (data[:-1] == data.take(predecessors[:-1], mode="clip"))
    )
    starts = np.flatnonzero(is_irreducible)
    prev_starts = predecessors[starts]
    match_ends = np.zeros(size, np.int64)
    match_ends[starts] = starts + _common_prefix_lengths(
        data, starts, prev_starts, size - np.maximum(starts, prev_starts)
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(symbols, is_s_type)

    approx_order = sorter.complete(
        np.sort(symbols[lms_positions].astype(np.int64) << 32 | lms_positions) % 2**32
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        approx_order[is_lms[approx_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() == len(ranks) - 1 else _sort_suffixes(ranks)
    )
    return sorter.complete(lms_positions[suffix_order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix); a run of one symbol has one type."""
    run_starts = arrays.find_run_starts(symbols)
    is_s_type_run = np.append(symbols[run_starts[:-1]] < symbols[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the substrings between consecutive leftmost S-type (LMS) positions."""
    itemsize = symbols.itemsize
    starts = itemsize * lms_positions[order]
    sizes = itemsize * (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    limits = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
    differs_from_prev = (
        _common_prefix_lengths(symbols, starts[1:], starts[:-1], limits) < sizes[1:]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = arrays.counts_to_offsets(differs_from_prev)
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes.

    A left-to-right scan places the L-type suffixes and a right-to-left scan places the S-type
    suffixes. The second scan reuses the first on the reversed array. Position 0 has no
    predecessor, so it also serves as a placeholder for slots that a scan should skip.
    """

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self._symbols = symbols
        max_symbol = int(symbols.max())
        type_counts = np.bincount(
            2 * symbols.astype(np.int64) + is_s_type, minlength=2 * max_symbol + 2
        )
        self._bounds = arrays.counts_to_offsets(type_counts)[::2]
        self._takes_smaller = np.repeat(
            np.tile([False, True], max_symbol + 1), type_counts
        )
        prev_symbols = symbols[:-1].astype(np.int32)
        prev_is_s_type = is_s_type[:-1]
        self._larger_bucket = np.append(
            np.int32(-1), np.where(prev_is_s_type, -1, prev_symbols)
        )
        self._smaller_bucket = np.append(
            np.int32(-1), np.where(prev_is_s_type, max_symbol - prev_symbols, -1)
        )

    def complete(self, lms_positions: np.ndarray) -> np.ndarray:
        order = np.where(self._takes_smaller, 0, _EMPTY_SLOT)
        buckets = self._symbols[lms_positions]
        tail_offsets = np.cumsum(np.bincount(buckets))[buckets] - np.arange(
            len(lms_positions)
        )
        order[self._bounds[1:][buckets] - tail_offsets] = lms_positions
        _scan(order, self._larger_bucket, self._bounds[:-1].copy())
        reversed_order = np.where(self._takes_smaller, _EMPTY_SLOT, order)[::-1].copy()
        _scan(reversed_order, self._smaller_bucket, len(order) - self._bounds[:0:-1])
        return reversed_order[::-1]


def _scan(
    order: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``order`` and insert each suffix's predecessor at the head of its bucket.

    Entries before the next empty slot are final, so they are processed as one vectorized block.
    A scalar loop is cheaper when blocks are short, such as in a long run of one symbol.
    """
    position, lookahead = 0, _MAX_BLOCK
    while position < len(order):
        block = order[position : position + lookahead]
        if block[first_empty := block.argmin()] == _EMPTY_SLOT:
            block = block[:first_empty]
        lookahead = min(3 * len(block) + _SCALAR_STEPS, _MAX_BLOCK)
        if len(block) < _MIN_BLOCK:
            _induce_scalar(order.data, predecessor_buckets.data, heads.data, position)
            position += _SCALAR_STEPS
            continue
        buckets = predecessor_buckets[block]
        active_indices = (buckets >= 0).nonzero()[0]
        keys = buckets[active_indices].astype(np.int64) << 32 | active_indices
        keys.sort()
        buckets = keys >> 32
        indices = np.arange(len(keys))
        run_start = indices.copy()
        run_start[1:] *= buckets[1:] != buckets[:-1]
        slots = heads[buckets] + indices - np.maximum.accumulate(run_start)
        order[slots] = block[keys & 0xFFFFFFFF] - 1
        np.add.at(heads, buckets, 1)
        position += len(block)


def _induce_scalar(
    order: memoryview, predecessor_buckets: memoryview, heads: memoryview, start: int
) -> None:
    for suffix in order[start : start + _SCALAR_STEPS]:
        if (bucket := predecessor_buckets[suffix]) >= 0:
            order[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
):
    """Return the common prefix length for each pair of byte offsets, capped at ``limits``."""
    words = arrays.sliding_uint64_view(data)
    lengths = np.zeros(len(left_starts), np.int64)
    pending, bytes_compared = np.flatnonzero(limits > 0), 0
    while pending.size:
        num_words = min(_WORDS_PER_PASS // pending.size, bytes_compared // 8) + 1
        offsets = bytes_compared + 8 * np.arange(num_words)
        left, right = (
            np.minimum(starts[pending, None] + offsets, data.nbytes)
            for starts in (left_starts, right_starts)
        )
        diffs = words[left] ^ words[right]
        mismatch_index = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(pending.size), mismatch_index]
        equal_bytes = np.bitwise_count((first_diff & -first_diff) - np.uint64(1)) >> 3
        all_equal = first_diff == 0
        lengths[pending] = bytes_compared + np.where(
            all_equal, 8 * num_words, 8 * mismatch_index + equal_bytes
        )
        bytes_compared += 8 * num_words
        pending = pending[all_equal & (limits[pending] > bytes_compared)]
    return np.minimum(lengths, limits)
