"""Synthetic text generators for tests."""

import random

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of two to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate ``num_sentences`` ten-word sentences, one per line."""
    return "\n".join(
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(num_sentences)
    )


def replace_random_words(
    rng: random.Random, original: list[str], max_edits: int
) -> list[str]:
    """Return a copy of ``original`` with up to ``max_edits`` words replaced."""
    edited = list(original)
    for word in words(rng, max_edits):
        edited[rng.randrange(len(edited))] = word
    return edited
