"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007) over 64-bit keys.

Each count is quantized to a level, and the events (key, 1) through (key, level) are inserted. A
lookup probes levels from 1 upward until the first miss. Levels are therefore never underestimated,
and each extra level of overestimation is about 100 times less likely. Most keys are rare and cost
one event. All bits of an event share one 64-bit word, so a probe is a single memory read.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np

_BITS_SET_PER_EVENT = 5
# SplitMix64 generator constants.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def scale(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to the range [0, `size`), preserving order."""
    return ((hashes >> 32) * np.asarray(size, np.uint64) >> 32).view(np.int64)


@dataclass(frozen=True)
class LogFrequencyBloom:
    """Quantization and storage scheme for counts. Each shard is a plain array of 64-bit words."""

    base: int = 2
    bits_per_event: int = 12

    def __post_init__(self) -> None:
        if self.base < 2:
            raise ValueError("levels need a base of 2 or more")

    def levels_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantize each count to 1 + floor(log_base(count)), or 0 for a count of 0."""
        powers = [self.base**i for i in range(63) if self.base**i < 2**63]
        return np.searchsorted(powers, counts, side="right")

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's lower and upper bounds."""
        lower_bounds = float(self.base) ** np.arange(levels.max(initial=0))
        return np.concatenate(
            [[0.0], np.sqrt(lower_bounds * (lower_bounds * self.base - 1))]
        )[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a shard sized to fit the given distinct keys and their counts."""
        levels = self.levels_of(counts)
        bitset = np.zeros(
            max(1, ceil(levels.sum() * self.bits_per_event / 64)), np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            event_hashes, masks = _hash_events(keys, level)
            np.bitwise_or.at(bitset, scale(event_hashes, len(bitset)), masks)
        return bitset

    def probe(
        self, bitset: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Look up each key's level in concatenated shards delimited by `shard_offsets`."""
        shard_ids = scale(keys, len(shard_offsets) - 1)
        starts = shard_offsets[shard_ids]
        sizes = np.diff(shard_offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        rows = np.arange(len(keys))
        for level in count(1):
            event_hashes, masks = _hash_events(keys[rows], level)
            rows = rows[
                bitset[starts[rows] + scale(event_hashes, sizes[rows])] & masks == masks
            ]
            if not len(rows) or level > 63:
                return levels
            levels[rows] = level


def _hash_events(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's hash and bitmask. The hash's upper 32 bits select the word to mask."""
    event_hashes = mix_hash64(keys + level * _INCREMENT % 2**64)
    masks = np.zeros_like(event_hashes)
    for i in range(_BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (event_hashes >> 6 * i & 63)
    return event_hashes, masks
