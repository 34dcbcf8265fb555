"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def build_shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def duplicate_groups(docs: Iterable[Sequence], width: int) -> list[tuple]:
    """Group near-duplicates by exact Jaccard similarity over all pairs that share a shingle."""
    shingle_sets = {doc_id: build_shingle_set(text, width) for doc_id, text in docs}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter()
        for shingle in shingles:
            overlaps.update(inverted_index[shingle])
            inverted_index[shingle].append(doc_id)
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
    components = find_connected_components(shingle_sets, edges)
    return [
        (i, len(shingles), components[i], components[i] == i)
        for i, shingles in shingle_sets.items()
    ]


def find_generic_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_by_dot_product(
    queries: Iterable[Sequence], candidates: Sequence[Sequence], k: int
) -> list:
    result = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return result
