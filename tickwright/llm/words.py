"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

import sys
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwright.llm.batches import SLICE_BYTES, as_strings, balanced_ranges

HASH_BASE = 0x9E3779B97F4A7C15
# Chinese and Japanese are written without spaces, so each of these characters counts as a word.
IDEOGRAPHS = range(0x2E80, 0xA000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].astype(np.uint64)
    for offset in range(1, ngram_size):
        ngrams *= np.uint64(HASH_BASE)
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the half-open ranges, along with the index of its source range."""
    lengths = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
        range_indices,
    )


def build_case_folding_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters of any script and maps word separators to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.view("U1")
    is_word_char = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table * is_word_char


def code_points(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with a space around each and map the code points through `table`.

    Returns the mapped array and the boundary offsets of the texts within it.
    """
    strings = as_strings(texts)
    joined = " ".join(["", *strings, ""]).encode("utf-32-le")
    return table[np.frombuffer(joined, np.uint32)], np.cumsum(
        [1, *(len(string) + 1 for string in strings)]
    )


class Words(NamedTuple):
    """The words of a batch of texts, stored in flat arrays. Text i's words are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Return the word hashes for each text."""
        return [self.hashes[start:stop] for start, stop in pairwise(self.bounds)]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def span(self, text_index: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the half-open code point range covering `first_word` through `last_word` within a text."""
        return int(self.starts[first_word] - self.origins[text_index]), int(
            self.ends[last_word] - self.origins[text_index]
        )

    def shingles(self, ngram_size: int) -> list[np.ndarray]:
        """Return the word n-gram hashes for each text.

        A text with fewer than `ngram_size` words yields a single shingle, and a blank text yields none.
        """
        ngrams = ngram_hashes(self.hashes, ngram_size)
        return [
            (
                ngrams[start : stop - ngram_size + 1]
                if stop - start >= ngram_size
                else ngram_hashes(self.hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in pairwise(self.bounds.tolist())
        ]


class WordSplitter:
    """Case-insensitive tokenizer that treats alphanumeric sequences as words. Lookup tables are built lazily."""

    @cached_property
    def _table(self) -> np.ndarray:
        return build_case_folding_table(keep_digits=True)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        return _powers(HASH_BASE, SLICE_BYTES), _powers(
            pow(HASH_BASE, -1, 1 << 64), SLICE_BYTES
        )

    def _joinable(self, codes: np.ndarray) -> np.ndarray:
        return (codes != 0) & ((codes < IDEOGRAPHS.start) | (codes >= IDEOGRAPHS.stop))

    def split(self, texts: pa.Array) -> Words:
        """Tokenize the texts into words. Null texts yield no words."""
        codes, text_offsets = code_points(texts, self._table)
        is_word_char = codes != 0
        is_joinable = self._joinable(codes)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        return Words(
            self._hashes(codes, starts, ends),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            text_offsets,
        )

    def _hashes(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a polynomial hash of each word.

        Sums the word's code points weighted by increasing powers, then divides by the power at its start offset.
        """
        powers, inverses = self._powers
        hashes = np.empty(len(starts), np.uint64)
        for word_slice in balanced_ranges(
            np.diff(starts, append=len(codes)), SLICE_BYTES
        ):
            chunk = codes[starts[word_slice.start] : ends[word_slice.stop - 1]]
            offsets = starts[word_slice] - starts[word_slice.start]
            weights = (
                powers[: len(chunk)]
                if len(chunk) <= len(powers)
                else _powers(HASH_BASE, len(chunk))
            )
            hashes[word_slice] = mix64(
                np.add.reduceat(chunk * weights, offsets) * inverses[offsets]
            )
        return hashes


class WhitespaceSplitter(WordSplitter):
    """Tokenizer that splits on ASCII whitespace and lowercases only A to Z."""

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
        table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
        table[list(b" \t\n\v\f\r")] = 0
        return table

    def _joinable(self, codes: np.ndarray) -> np.ndarray:
        return codes != 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
