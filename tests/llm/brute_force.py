"""Brute-force reference implementations of the operators, shared across test modules."""

from collections.abc import Iterable
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.support import words_of


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Find connected components by merging the node sets that each edge connects."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def compute_simhash(text):
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    is_set = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return to_int64(sum(flag << bit for bit, flag in enumerate(is_set)))


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    similar_pairs = (
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, similar_pairs)


def is_card_number(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )
