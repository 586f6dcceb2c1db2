"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie of terms."""

from collections.abc import Sequence

import numpy as np

from tickframe.llm import arrays

MAX_EDITS = 2
MAX_TERM_LENGTH = 28

_MAX_WORD_LENGTH = MAX_TERM_LENGTH + MAX_EDITS
_WORDS_PER_BATCH = 2048


class LexiconTrie:
    """A trie of terms with per-term edit distance limits and nodes numbered in level order.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        max_length = max(map(len, terms), default=0)
        max_distance = max(max_edits, default=0)
        if max_length > MAX_TERM_LENGTH or max_distance > MAX_EDITS:
            raise ValueError(
                f"Terms may have {MAX_TERM_LENGTH} characters and {MAX_EDITS} edits"
            )
        prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._child_counts = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + arrays.counts_to_offsets(self._child_counts)[:-1]
        code_points = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self._alphabet, self._symbol = np.unique(code_points, return_inverse=True)

        self._max_edits = np.array(max_edits, np.int64)
        self._term = np.full(len(prefixes), -1)
        self._edits_below = np.zeros(len(prefixes), np.int64)
        self._lengths_below = np.zeros(len(prefixes), np.uint32)
        for index, (term, edits) in enumerate(zip(terms, max_edits)):
            path = [node_by_prefix[term[:end]] for end in range(len(term) + 1)]
            lengths = range(max(len(term) - edits, 0), len(term) + edits + 1)
            self._term[path[-1]] = index
            self._edits_below[path] = np.maximum(self._edits_below[path], edits)
            self._lengths_below[path] |= sum(1 << length for length in lengths)

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest matching term index (first on ties, -1 if none) and distance."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        no_match = (MAX_EDITS + 1) << 32
        best = np.full(len(words), no_match)
        candidates = np.flatnonzero(lengths <= _MAX_WORD_LENGTH)
        for start in range(0, len(candidates), _WORDS_PER_BATCH):
            batch = candidates[start : start + _WORDS_PER_BATCH]
            encoded = "".join([words[index] for index in batch.tolist()]).encode(
                "utf-32-le"
            )
            for word, term, edits in self._walk(
                np.frombuffer(encoded, "<u4"), lengths[batch]
            ):
                np.minimum.at(best, batch[word], edits << 32 | term)
        return np.where(best == no_match, -1, best & 0xFFFFFFFF), best >> 32

    def _walk(self, code_points: np.ndarray, lengths: np.ndarray):
        """Intersect all words' automata with the trie, level by level, and yield the matches.

        Bit ``i`` of ``states[e]`` is set if the node's prefix is within ``e`` edits of the word's
        first ``i`` characters. A branch is pruned once no state within its edit limit is active.
        """
        position_masks = self._places(code_points, lengths)
        accepting = (1 << lengths).astype(np.uint32)
        word = np.arange(len(lengths))
        node = np.zeros(len(lengths), np.int64)
        initial = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint32
        )
        states = np.repeat(initial[:, None], len(word), axis=1)
        transpositions = np.zeros((MAX_EDITS, len(word)), np.uint32)
        while word.size:
            child_counts = self._child_counts[node]
            parent = np.repeat(np.arange(len(word)), child_counts)
            node = arrays.expand_ranges(self._first_child[node], child_counts)
            length_matches = np.flatnonzero(
                self._lengths_below[node] & accepting[word[parent]]
            )
            parent = parent[length_matches]
            node = node[length_matches]
            word = word[parent]
            match_masks = position_masks[
                word * len(self._alphabet) + self._symbol[node]
            ]
            states, transpositions = _advance_automata(
                states.take(parent, 1), transpositions.take(parent, 1), match_masks
            )

            allowed_states = states[self._edits_below[node], np.arange(len(word))]
            active = np.flatnonzero(allowed_states & (2 * accepting[word] - 1))
            word, node = word[active], node[active]
            states = states.take(active, 1)
            transpositions = transpositions.take(active, 1)

            terminals = np.flatnonzero(self._term[node] >= 0)
            term = self._term[node[terminals]]
            edits = (states[:, terminals] & accepting[word[terminals]] == 0).sum(axis=0)
            accepted = edits <= self._max_edits[term]
            yield word[terminals][accepted], term[accepted], edits[accepted]

    def _places(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per (word, symbol) of the 1-based positions where the symbol occurs."""
        offsets = arrays.counts_to_offsets(lengths)
        word_ids = arrays.offsets_to_segment_ids(offsets)
        symbols = np.minimum(
            self._alphabet.searchsorted(code_points), len(self._alphabet) - 1
        )
        in_alphabet = self._alphabet[symbols] == code_points
        bits = in_alphabet * (2 << (np.arange(len(word_ids)) - offsets[word_ids]))
        position_masks = np.zeros(len(lengths) * len(self._alphabet), np.uint32)
        np.add.at(
            position_masks,
            word_ids * len(self._alphabet) + symbols,
            bits.astype(np.uint32),
        )
        return position_masks


def _advance_automata(
    states: np.ndarray, transpositions: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Advance the automata by one term character, whose word positions are in ``match_masks``."""
    next_states = (states << 1) & match_masks
    for edits in range(1, MAX_EDITS + 1):
        prev_row = states[edits - 1]
        next_states[edits] |= prev_row | (prev_row | next_states[edits - 1]) << 1
        next_states[edits] |= transpositions[edits - 1] & match_masks << 1
    return next_states, (states[:-1] << 2) & match_masks
