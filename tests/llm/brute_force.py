"""Brute-force reference implementations of the exact corpus operators, on lists of (doc_id, text)."""

import re
import string
from fractions import Fraction
from itertools import combinations

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(rows: list[tuple], width: int = 50) -> list[tuple]:
    """Remove spans seen in a lower-ID document. Return each row's ID, byte size, removed spans and remaining bytes."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    results = []
    for (doc_id, _), (rank, text) in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def get_shingles(text: str | None, width: int) -> set[tuple]:
    """Return the distinct word shingles. Non-blank text with fewer than ``width`` words yields a single shingle."""
    tokens = words((text or "").translate(LOWER_CASE))
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width, 0) + 1)
        }
        if tokens
        else set()
    )


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicates(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity. Return each row's ID, shingle count and component."""
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if not x.isdisjoint(y) and len(x & y) >= threshold * len(x | y)
    ]
    labels = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in doc_shingles
    ]


def jaccard_join(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> tuple[list, list]:
    """Return the similar pairs of distinct shingle sets, and each row's ID, representative and degree (match count)."""
    doc_shingles = [
        (doc_id, frozenset(get_shingles(text, width) if doc_id is not None else ()))
        for doc_id, text in rows
    ]
    ids_by_set = {
        shingles: [doc_id for doc_id, other in doc_shingles if other == shingles]
        for _, shingles in doc_shingles
        if shingles
    }
    pairs = []
    degrees = {shingles: len(ids) - 1 for shingles, ids in ids_by_set.items()}
    for x, y in combinations(ids_by_set, 2):
        if len(x & y) >= threshold * len(x | y):
            pairs.append(
                (
                    *sorted([min(ids_by_set[x]), min(ids_by_set[y])]),
                    len(x & y) / len(x | y),
                )
            )
            degrees[x], degrees[y] = degrees[x] + len(ids_by_set[y]), degrees[y] + len(
                ids_by_set[x]
            )
    return pairs, [
        (doc_id, min(ids_by_set.get(shingles, [doc_id])), degrees.get(shingles, 0))
        for doc_id, shingles in doc_shingles
    ]
