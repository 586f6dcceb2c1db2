"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm import arrays
from tickframe.llm.words import WordCache, Words, is_any_of, is_digit, is_alphanumeric

LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money. Plurals with a trailing "s" also match.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet yard mile
    mg g kg gram kilogram ton ounce oz pound lb ml l liter litre gallon cup
    second minute hour day week month year mph cent dollar euro yen percent degree
""".split()

# Words that are often capitalized at the start of a sentence and must not be classified as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how i if in is it its let many most no now of on our she since so
    some suppose that the their then there these they this to was we what when where which while
    who why with you your
""".split()

_PLACEHOLDERS = arrays.mix64(np.arange(1, 5, dtype=np.uint64))


@dataclass(frozen=True)
class Templates:
    """A batch of texts tokenized into alphanumeric runs; a number like 1,234.5 is one token.

    ``values`` holds the hash of each lowercased token, with its kind encoded in the low bits
    selected by the ``KIND_BITS`` mask.
    """

    words: Words
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cache: WordCache) -> "Templates":
        """Tokenize the texts and classify each token independently of its context."""
        words = Words.split(texts, _is_token_byte)
        return cls(
            words,
            cache.lookup(
                words.hashes,
                lambda misses: _hash_tokens_with_kind(words.strings(misses)),
            ),
        )

    def verbatim_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and hash, ignoring case and punctuation."""
        starts = self.words.window_starts(width)
        token_hashes = (self.values | KIND_BITS).view(np.uint64)
        return starts, arrays.hash_windows(token_hashes, width)[starts]

    def template_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window start indices and hashes after substituting placeholders.

        A window is included if it has at least one placeholder and at most half its tokens are
        placeholders. One made up mostly of placeholders would match any list of names or table of
        numbers.
        """
        kinds = self.values & KIND_BITS
        starts = self.words.window_starts(width)
        cumulative_counts = arrays.counts_to_offsets(kinds != LITERAL)
        placeholder_counts = (
            cumulative_counts[starts + width] - cumulative_counts[starts]
        )
        starts = starts[(placeholder_counts > 0) & (2 * placeholder_counts <= width)]
        token_hashes = np.where(
            kinds == LITERAL, self.values.view(np.uint64), _PLACEHOLDERS[kinds]
        )
        return starts, arrays.hash_windows(token_hashes, width)[starts]


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    token_mask = is_alphanumeric(data)
    digit_mask = is_digit(data)
    token_mask[1:-1] |= digit_mask[:-2] & is_any_of(data[1:-1], b".,") & digit_mask[2:]
    return token_mask


def _hash_tokens_with_kind(tokens: pa.Array) -> np.ndarray:
    lowercased = pc.utf8_lower(tokens)

    def is_in(vocabulary: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(vocabulary)))

    data, offsets = arrays.flatten_strings(lowercased)
    kinds = np.select(
        [
            is_digit(data[offsets[:-1]]) | is_in(NUMBER_WORDS),
            is_in([*UNITS, *(f"{unit}s" for unit in UNITS)]),
            np.asarray(pc.utf8_is_title(tokens)) & ~is_in(SENTENCE_OPENERS),
        ],
        [NUMBER, UNIT, NAME],
        LITERAL,
    )
    return arrays.hash_strings(lowercased).view(np.int64) & ~KIND_BITS | kinds
