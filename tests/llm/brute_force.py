"""Brute-force reference implementations of the operators, using dicts of id to text."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs(flags) -> list[tuple[int, int]]:
    spans, pos = [], 0
    for flag, run in groupby(flags):
        start, pos = pos, pos + len(list(run))
        if flag:
            spans.append((start, pos))
    return spans


def repeated_bytes(texts: dict, length: int) -> dict:
    """Return each document's byte count, removed duplicate spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                duplicate_mask[pos : pos + length] = b"\1" * length
            seen.add(data[pos : pos + length])
        deduplicated = bytes(
            byte for byte, flag in zip(data, duplicate_mask) if not flag
        )
        result[doc_id] = (len(data), find_runs(duplicate_mask), deduplicated)
    return result


def repeated_words(texts: dict, length: int) -> dict:
    """Return each document's word count, removed duplicate spans and remaining words."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            " ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        ]
        duplicate_mask = bytearray(len(words))
        for pos, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_mask[pos : pos + length] = b"\1" * length
        seen.update(ngrams)
        result[doc_id] = (
            len(words),
            find_runs(duplicate_mask),
            [w for w, flag in zip(words, duplicate_mask) if not flag],
        )
    return result


def components(ids, edges) -> dict:
    """Map each id to the minimum id in its connected component using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicates(texts: dict, shingle_words: int) -> dict:
    """Return each document's shingle count and component id at a Jaccard threshold of 0.8."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_LOWER))
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingle_sets[doc_id] = shingles = {
            " ".join(words[pos : pos + shingle_words]) for pos in starts
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        node: (len(shingle_sets[node]), root)
        for node, root in components(texts, edges).items()
    }


def base_counts(text: str | None) -> tuple:
    """Return the ``quality_rules.COUNTS`` values, followed by whether the base check fails."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in _SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes: dict) -> dict:
    """Compute source targets with cyclic weights 1, 2, 3, redistributing excess over 3 epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: Fraction(remaining_budget * w, sum(uncapped.values()))
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped
