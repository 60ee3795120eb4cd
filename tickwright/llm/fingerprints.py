"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer, here k bytes of UTF-8, is a closed syncmer if its first or last s-mer has the smallest hash of all its s-mers.
These syncmers serve as anchors. Selection depends only on the k-mer, so a passage has the same anchors regardless of
context. Anchors are at most k - s bytes apart, so every shared passage of 2k - s bytes contains one.

A fingerprint is the hex digest of the full text, a colon, and its Base64-encoded anchors. A passage too short to have
an anchor can make up much of a short text, so short texts also get colon-separated sets of shorter anchors.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tickwright.llm.batches import SLICE_BYTES, as_bytes, as_strings, per_text
from tickwright.llm.corpus import with_fields
from tickwright.llm.words import HASH_BASE, mix64

# Serialized anchor: the k-mer hash and the distance from the previous anchor.
ANCHOR = np.dtype([("hash", "<u4"), ("gap", "u1")])
MAX_K = 255
BYTE_WEIGHTS = mix64(np.arange(1, MAX_K + 1, dtype=np.uint64))
# (byte limit, k, s): texts shorter than the limit get an additional anchor set with these lengths.
FINER_SETS = ((320, 12, 8), (48, 4, 3))


@dataclass(frozen=True)
class Syncmers:
    """A syncmer scheme defined by its k-mer and s-mer lengths. Anchor density is about 2 per k - s + 1 bytes."""

    k: int = 32
    s: int = 6

    def __post_init__(self):
        if not (1 <= self.s <= 8 and self.s < self.k <= MAX_K):
            raise ValueError(f"need 1 <= s <= 8 and s < k <= {MAX_K}")

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of a text's closed syncmers."""
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for start in range(0, len(text) - self.k + 1, SLICE_BYTES):
            chunk = text[start : start + SLICE_BYTES + self.k - 1]
            offsets = self._closed(chunk)
            kmers = sliding_window_view(np.frombuffer(chunk, np.uint8), self.k)[offsets]
            positions.append(offsets + start)
            hashes.append((kmers @ BYTE_WEIGHTS[: self.k]) >> np.uint64(32))
        return np.concatenate(positions), np.concatenate(hashes)

    def inner_hashes(self, text: bytes) -> np.ndarray:
        """Hash the s-mer at every position, reading it as the low bytes of an unaligned 64-bit word."""
        unaligned_words = np.ndarray(
            len(text) - self.s + 1, "<u8", text + bytes(8), strides=(1,)
        )
        return (unaligned_words & np.uint64((1 << 8 * self.s) - 1)) * np.uint64(
            HASH_BASE
        )

    def _closed(self, text: bytes) -> np.ndarray:
        smer_hashes = minima = self.inner_hashes(text)
        window, covered = self.k - self.s + 1, 1
        while covered < window:
            step = min(covered, window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[window - 1 :])
        )

    def _encoded(self, text: bytes) -> str:
        positions, hashes = self.anchors(text)
        anchors = np.empty(len(positions), ANCHOR)
        anchors["hash"], anchors["gap"] = hashes, np.diff(positions, prepend=0)
        return b64encode(anchors.tobytes()).decode()

    def fingerprint(self, text: bytes) -> str:
        """Compute the fingerprint of a text."""
        finer = [
            Syncmers(k, s)
            for limit, k, s in FINER_SETS
            if len(text) < limit and k < self.k
        ]
        return ":".join(
            [
                xxhash.xxh3_128_hexdigest(text),
                *(syncmers._encoded(text) for syncmers in [self, *finer]),
            ]
        )


class Anchors(NamedTuple):
    """A parsed fingerprint, with anchors sorted for matching by a composite key of hash and occurrence index."""

    digest: str
    keys: np.ndarray
    positions: np.ndarray
    finer: "Anchors | None" = None

    @classmethod
    def of(cls, fingerprint: str) -> "Anchors":
        """Parse a fingerprint string."""
        digest, encoded, *finer_sets = fingerprint.split(":")
        finer = cls.of(":".join([digest, *finer_sets])) if finer_sets else None
        anchors = np.frombuffer(b64decode(encoded), ANCHOR)
        order = anchors["hash"].argsort(kind="stable")
        hashes = anchors["hash"][order].astype(np.int64)
        occurrence_idx = np.arange(len(hashes)) - hashes.searchsorted(hashes)
        return cls(
            digest,
            hashes << 31 | occurrence_idx,
            anchors["gap"].cumsum(dtype=np.int64)[order],
            finer,
        )

    def likeness(self, other: "Anchors") -> float:
        """Return the similarity of two texts: the fraction of their anchors that match in both content and position.

        A shared anchor counts if its position is unchanged, or if another anchor has the same shift. Inserting or
        swapping passages therefore loses only the anchors at their boundaries, and chance hash collisions are ignored.
        The comparison uses the finest anchor set that both texts have.
        """
        if self.digest == other.digest:
            return 1.0
        if self.finer and other.finer:
            return self.finer.likeness(other.finer)
        if not len(self.keys) or not len(other.keys):
            return 0.0
        other_idx = np.minimum(other.keys.searchsorted(self.keys), len(other.keys) - 1)
        is_shared = other.keys[other_idx] == self.keys
        shifts = np.sort(
            other.positions[other_idx[is_shared]] - self.positions[is_shared]
        )
        is_match = shifts == 0
        same_shift = shifts[1:] == shifts[:-1]
        is_match[1:] |= same_shift
        is_match[:-1] |= same_shift
        return 2 * np.count_nonzero(is_match) / (len(self.keys) + len(other.keys))


def fingerprint_texts(
    docs: DataFrame, compare_with: tuple[str, ...] = (), syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add a `fingerprint` column computed from the full `text`, without a shuffle.

    For each text column NAME in `compare_with`, also add `NAME_fingerprint` and `near_NAME`, its similarity to `text`
    from 0 to 1. Identical texts have identical fingerprints and a similarity of 1.

    All rows are returned, including duplicates. Null text is treated as empty. Texts under four bytes have no anchors,
    so they match only exact copies. Other columns pass through, and any that share an output name are replaced.
    """

    def fingerprint_row(text: bytes, *other_texts: bytes) -> tuple:
        row = [syncmers.fingerprint(text)]
        anchors = Anchors.of(row[0]) if other_texts else None
        for other_fingerprint in map(syncmers.fingerprint, other_texts):
            row += [other_fingerprint, anchors.likeness(Anchors.of(other_fingerprint))]
        return tuple(row)

    def fingerprint_batch(*columns: pa.Array) -> list[tuple]:
        return list(map(fingerprint_row, *map(as_bytes, columns)))

    fields = [
        "fingerprint string",
        *(
            f"`{name}_fingerprint` string, `near_{name}` double"
            for name in compare_with
        ),
    ]
    return with_fields(
        docs, per_text(fingerprint_batch, ", ".join(fields), "text", *compare_with)
    )


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the similarity (0 to 1) of two fingerprints built with the same k and s, or null if either is null."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> list[tuple]:
        pairs = zip(as_strings(left), as_strings(right))
        return [
            (Anchors.of(a).likeness(Anchors.of(b)) if a and b else None,)
            for a, b in pairs
        ]

    return per_text(compute_similarity, "likeness double", fingerprint, other)[
        "likeness"
    ]
