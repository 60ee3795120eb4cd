"""A static map from 128-bit hashes to counts, backed by a minimal perfect hash (Limasset et al., SEA 2017).

Each level is a bit array. A key that hashes to a slot without a collision sets that bit, and colliding keys move to
the next level. The rank of a key's bit (the number of set bits before it) indexes the fingerprint and count arrays.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickwright.llm.words import mix64

SLOTS_PER_KEY = 2
ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
}
MAX_COUNT = np.iinfo(np.uint32).max


def _hash_to_slots(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(size)).view(
        np.int64
    )


@dataclass
class CountTable:
    """Stores about 3.3 bits of perfect hash data, a 64-bit fingerprint and a saturating 32-bit count per key."""

    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray
    ) -> "CountTable":
        """Build a table from one or more distinct keys, given as their high and low 64 bits."""
        levels = []
        assigned = []
        pending = np.arange(len(high))
        while len(pending):
            size = 64 * -(-SLOTS_PER_KEY * len(pending) // 64)
            slots = _hash_to_slots(high[pending], low[pending], len(levels), size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            collision_free = levels[-1][slots]
            assigned.append(pending[collision_free][np.argsort(slots[collision_free])])
            pending = pending[~collision_free]
        order = np.concatenate(assigned)
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(
            np.array([len(level) for level in levels]),
            bits,
            low[order],
            np.minimum(counts[order], MAX_COUNT),
        )

    @classmethod
    def from_bytes(cls, serialized: dict) -> "CountTable":
        """Deserialize a table from the output of `to_bytes`."""
        return cls(
            **{
                name: np.frombuffer(serialized[name], dtype)
                for name, dtype in ARRAY_TYPES.items()
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each array to bytes, keyed by field name."""
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in ARRAY_TYPES.items()
        }

    @cached_property
    def _bits_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        return np.cumsum(popcounts) - popcounts

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's array index. A key that is not in the table gets -1 or another key's index."""
        ranks = np.full(len(high), -1)
        pending = np.arange(len(high))
        offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            slots = _hash_to_slots(high[pending], low[pending], level, size) + offset
            words = self.bits[slots >> 6]
            mask = np.uint64(1) << (slots & 63).view(np.uint64)
            hit = words & mask != 0
            ranks[pending[hit]] = (
                self._bits_before[slots >> 6]
                + np.bitwise_count(words & (mask - np.uint64(1)))
            )[hit]
            pending, offset = pending[~hit], offset + size
        return ranks

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if there is no entry with a matching fingerprint."""
        ranks = self.places(high, low)
        return np.where(
            (ranks >= 0) & (self.fingerprints[ranks] == low), self.counts[ranks], 0
        )
