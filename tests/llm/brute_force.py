"""Unoptimized pure-Python reference implementations of the corpus operators."""

import re
import string
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

WHITESPACE = " \t\n\x0b\x0c\r"
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Minimize the largest shard size over all contiguous partitions by dynamic programming."""
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(8)}
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def jaccard(
    texts: dict, ngram_size: int, threshold: float
) -> dict[int, tuple[int, int, int]]:
    """Map each ID to its shingle count, the minimum ID in its component, and its degree."""
    shingles = {}
    exact_threshold = Fraction(str(threshold))
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_ASCII_LOWER_TABLE))
        starts = range(max(len(words) - ngram_size + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[i : i + ngram_size]) for i in starts}
    neighbours = defaultdict(set)
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and b and min(len(a), len(b)) >= threshold * max(len(a), len(b)) - 1:
            overlap = len(a & b)
            if overlap and overlap >= exact_threshold * (len(a) + len(b) - overlap):
                neighbours[id_a].add(id_b)
                neighbours[id_b].add(id_a)
    roots = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    }


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def edit_distance(source: str, target: str) -> int:
    """Return the restricted Damerau-Levenshtein (optimal string alignment) distance."""
    dist = [[i + j for j in range(len(target) + 1)] for i in range(len(source) + 1)]
    for i in range(1, len(source) + 1):
        for j in range(1, len(target) + 1):
            substitution = dist[i - 1][j - 1] + (source[i - 1] != target[j - 1])
            dist[i][j] = min(dist[i - 1][j] + 1, dist[i][j - 1] + 1, substitution)
            if i > 1 and j > 1 and source[i - 2 : i] == target[j - 2 : j][::-1]:
                dist[i][j] = min(dist[i][j], dist[i - 2][j - 2] + 1)
    return dist[-1][-1]


def repeats(
    texts: dict, min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated substrings; map each ID to its maximal removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded.values()
        for i in range(len(data) - min_length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if hash_counts[hash(data[i : i + min_length])] > 1:
                mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return result


def line_dedup(texts: dict) -> dict[int, tuple[str, int, int]]:
    """Map each ID to its deduplicated text, original line count and dropped line count."""
    first_doc_ids, result = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        kept_lines = []
        for line in lines:
            key = line.strip(WHITESPACE).translate(_ASCII_LOWER_TABLE)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        result[doc_id] = "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
    return result


def evaluate_url_rules(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the URL's host, path, longest matching rule and allow/block verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.split("/")[0]
    host, path = host.translate(_ASCII_LOWER_TABLE), host_and_path[len(host) :]
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict
