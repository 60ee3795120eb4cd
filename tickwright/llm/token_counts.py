"""Count tokens with batch encoding. Python workers return only the counts."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwright.llm.batches import ROW_BYTES, as_bytes, balanced_ranges, per_text
from tickwright.llm.corpus import with_fields

BATCH_BYTES = 1 << 13
# Size limit of each task's token count cache, in bytes of text. The cache is cleared once it exceeds this.
CACHE_BYTES = 1 << 24
# UTF-8 lead bytes of all non-ASCII whitespace, and of U+2581, which SentencePiece treats as a space.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
SPLIT_PROBE_TEXT = "It's 12 o'clock, (naïve) Zoë said:\n\n  « x = y » 東京 <s> <|endoftext|> of the end. "


def safe_boundaries(text: np.ndarray) -> np.ndarray:
    """Return the UTF-8 offsets of single spaces between visible characters. Typical tokenizers never span these."""
    is_blank = text <= ord(" ")
    is_space_lead = np.isin(text, MULTIBYTE_SPACE_LEAD_BYTES)
    for shift in range(3):
        is_blank[shift:] |= is_space_lead[: max(len(text) - shift, 0)]
    return np.flatnonzero((text[1:-1] == ord(" ")) & ~is_blank[:-2] & ~is_blank[2:]) + 1


def split_at_safe_boundaries(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries, returning the chunks and the offsets that delimit each text's chunks.

    Each text's first chunk is prefixed with a newline, which marks it as the first and separates adjacent texts.
    """
    joined = np.frombuffer(b"\n" + b"\n".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets = np.sort(
        np.concatenate([text_offsets, safe_boundaries(joined)]), kind="stable"
    )
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, joined))],
    )
    return chunks, offsets.searchsorted(text_offsets)


class TokenCounter:
    """Counts tokens using a vocabulary file. Its content is serialized with the tasks, so executors need no copy."""

    def __init__(
        self,
        path: str,
        batch_bytes: int = BATCH_BYTES,
        remembered_bytes: int = CACHE_BYTES,
    ):
        self._kind = Path(path).suffix
        if self._kind not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers file (.json) nor a SentencePiece model (.model)"
            )
        self._vocabulary = Path(path).read_bytes()
        self._batch_bytes = batch_bytes
        self._remembered_bytes = remembered_bytes
        self._known: dict[bytes, int] = {}
        self._known_bytes = 0

    @cached_property
    def _encode_batch(self) -> Callable[[list[str]], list]:
        if self._kind == ".model":
            processor = SentencePieceProcessor(model_proto=self._vocabulary)
            return lambda chunks: processor.encode(chunks, num_threads=1)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda chunks: tokenizer.encode_batch_fast(
            chunks, add_special_tokens=False
        )

    def _lengths(self, chunks: list[bytes], keep_space: bool) -> list[int]:
        """Return each chunk's token count, encoding in batches of roughly equal byte size."""
        texts = [
            (chunk if keep_space and chunk[:1] == b" " else chunk[1:]).decode(
                errors="replace"
            )
            for chunk in chunks
        ]
        batches = balanced_ranges(
            np.array([len(chunk) + ROW_BYTES for chunk in chunks]), self._batch_bytes
        )
        return [
            len(ids) for batch in batches for ids in self._encode_batch(texts[batch])
        ]

    @cached_property
    def _keep_space(self) -> bool | None:
        """Whether chunks need their leading space (some tokenizers add it), or None if splitting changes counts."""
        [expected], chunks = (
            self._encode_batch([SPLIT_PROBE_TEXT]),
            split_at_safe_boundaries([SPLIT_PROBE_TEXT.encode()])[0].to_pylist(),
        )
        return next(
            (
                keep
                for keep in (True, False)
                if sum(self._lengths(chunks, keep)) == len(expected)
            ),
            None,
        )

    def _recalled(self, chunks: list[bytes]) -> np.ndarray:
        """Return the token counts of distinct chunks, encoding only cache misses."""
        if self._known_bytes > self._remembered_bytes:
            self._known, self._known_bytes = {}, 0
        lengths = np.fromiter(map(self._known.get, chunks, repeat(-1)), np.int64)
        cache_misses = np.flatnonzero(lengths < 0)
        uncached = [chunks[index] for index in cache_misses]
        lengths[cache_misses] = self._lengths(uncached, self._keep_space)
        self._known.update(zip(uncached, lengths[cache_misses].tolist()))
        self._known_bytes += sum(map(len, uncached)) + ROW_BYTES * len(uncached)
        return lengths

    def count(self, column: pa.Array) -> list[tuple[int, int]]:
        """Return the byte count and token count of each text."""
        texts = as_bytes(column)
        if self._keep_space is None:
            token_counts = self._lengths([b"\n" + text for text in texts], False)
        else:
            chunks, bounds = split_at_safe_boundaries(texts)
            dict_encoded = chunks.dictionary_encode()
            lengths = self._recalled(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            token_counts = np.add.reduceat(
                lengths[dict_encoded.indices.to_numpy()], bounds[:-1]
            ).tolist()
        return list(zip(map(len, texts), token_counts))


def count_tokens(
    docs: DataFrame, vocabulary_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, excluding BOS, EOS and padding tokens.

    `vocabulary_path` points to a tokenizers file or a SentencePiece model. Texts are split wherever that cannot change
    the count, and a span with no safe boundary stays intact. Chunks missing from the task's cache are encoded
    `batch_bytes` at a time, so the encoder's memory usage does not depend on text length. No shuffle is required.

    All rows are returned, including duplicates. A null or empty text has 0 bytes and 0 tokens. Other columns pass
    through without being read, and existing columns with the output names are replaced.
    """
    counter = TokenCounter(vocabulary_path, batch_bytes)
    return with_fields(
        docs, per_text(counter.count, "n_bytes long, n_tokens long", "text")
    )
