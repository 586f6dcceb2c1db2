"""Split batches of text into words, represented as byte offsets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm import arrays


def not_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII digits."""
    return data - np.uint8(ord("0")) < 10


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and digits, plus non-ASCII bytes except common punctuation."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | is_digit(data) | (data >= 0x80)
    latin1_symbols = np.flatnonzero(data == 0xC2)
    mask[latin1_symbols[:, None] + np.arange(2)] = False
    lead_positions = np.flatnonzero(data == 0xE2)
    general_punctuation = lead_positions[data[lead_positions + 1] == 0x80]
    mask[general_punctuation[:, None] + np.arange(3)] = False
    return mask


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of bytes that match any of a small set of ASCII characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


@dataclass(frozen=True)
class Words:
    """Word spans (maximal runs of word bytes) in a batch of texts.

    ``data`` holds the newline-terminated texts, delimited by ``text_offsets``. The words of text
    ``i`` have indices from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: Callable = not_whitespace) -> "Words":
        """Split non-null texts into words."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        data, text_offsets = arrays.flatten_strings(terminated)
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return arrays.hash_ranges(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        return arrays.extract_substrings(
            self.data, self.starts[indices], self.ends[indices]
        ).view(pa.utf8())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        count = max(len(self.starts) - width + 1, 0)
        return np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])


class WordCache:
    """Fixed-size, direct-mapped cache of one integer per word; collisions evict the older entry."""

    def __init__(self, bits: int = 22):
        self._entries = np.zeros((1 << bits, 2), np.int64)

    def lookup(
        self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each word's value; ``compute`` receives one index per distinct uncached word."""
        keys = hashes.view(np.int64)
        slots = keys & (len(self._entries) - 1)
        entries = self._entries.take(slots, axis=0)
        values = entries[:, 1].copy()
        misses = np.flatnonzero(entries[:, 0] != keys)
        if misses.size:
            encoded = pc.dictionary_encode(keys[misses])
            codes = encoded.indices.to_numpy()
            unique_misses = np.empty(len(encoded.dictionary), np.int64)
            unique_misses[codes] = misses
            computed = compute(unique_misses)
            values[misses] = computed[codes]
            self._entries[slots[unique_misses]] = np.column_stack(
                [keys[unique_misses], computed]
            )
        return values
