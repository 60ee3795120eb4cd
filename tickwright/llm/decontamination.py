"""Benchmark decontamination: find candidates with rare n-gram seeds, then verify them with local alignment.

Words are lowercased runs of letters and digits, so matching ignores punctuation, case and line breaks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.batches import per_text, text_slices
from tickwright.llm.corpus import deduplicate_by_id, exclude_ids
from tickwright.llm.frequencies import bucket_index, count_hash_buckets
from tickwright.llm.words import Words, WordSplitter, expand_ranges, ngram_hashes
from tickwright.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum size of benchmark text for which the seed index is shipped to every task.
PART_BYTES = 16_000_000
FILTER_SHIFT = np.uint64(64 - 23)
MATCHES_SCHEMA = "matches array<struct<item_id long, score double, points long, start long, end long>>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting seeds and accepting matches.

    A seed is a rare n-gram of `seed_words` words from an item: its probability under the corpus word frequencies is
    below 2 ** -`seed_bits`, or it is in the rarer half of the item's n-grams. Rarity is based on unigram counts, so a
    widely leaked item keeps its seeds. An alignment is a match if it reaches `min_score` of the item's maximum points,
    or the points of `long_run` matching words. This catches partial items, such as those left by line deduplication.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_score: float = 0.45
    long_run: int = 10


class Alignment(NamedTuple):
    """The raw score of a local alignment and the indices of its first and last words in the passage."""

    points: int
    first: int
    last: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two word sequences, keeping one row of the score matrix in memory.

    Each cell stores its score times `scale` plus the start index of its alignment, so no traceback is needed. Gaps
    within a row are computed with a running maximum.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * GAP * scale
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        next_row = initial_row.copy()
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        next_row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + GAP * scale), initial_row[1:]
        )
        row = np.maximum.accumulate(next_row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        points, first = divmod(int(row[end]), scale)
        if points > best.points:
            best = Alignment(points, first, end - 1)
    return best


def _seeds(
    words: Words, word_counts: np.ndarray, criteria: MatchCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and starting word positions of the seeds in a batch of items."""
    width = criteria.seed_words
    bits = np.cumsum(
        np.append(
            0,
            -np.log2(
                (word_counts[bucket_index(words.hashes)] + 1) / (word_counts.sum() + 1)
            ),
        )
    )
    rarity = bits[width:] - bits[:-width]
    is_seed = np.zeros(len(words.hashes), bool)
    for start, stop in pairwise(words.bounds):
        if stop - start >= width:
            item_rarity = rarity[start : stop - width + 1].round(3)
            is_seed[start : stop - width + 1] = item_rarity >= min(
                criteria.seed_bits, np.median(item_rarity)
            )
    positions = np.flatnonzero(is_seed)
    return ngram_hashes(words.hashes, width)[positions], positions


def _find_best_match(
    item_hashes: np.ndarray,
    words: Words,
    text_idx: int,
    windows: Iterable[int],
    criteria: MatchCriteria,
) -> tuple[float, int, int, int] | None:
    """Return the score, points and span of an item's best match starting in one of a text's `windows`, or None.

    Each window has the length of the item. Seed hits that place the item's first word in the same window are aligned
    against a single passage. Ties go to the first match.
    """
    min_points = MATCH * min(criteria.min_score * len(item_hashes), criteria.long_run)
    # A seed hit alone is not enough evidence, so very short items must match in full.
    min_points = max(min_points, MATCH * min(len(item_hashes), 2 * criteria.seed_words))
    (origin, stop), best = words.bounds[text_idx : text_idx + 2], None
    for window in windows:
        start = max(origin, origin + (window - 1) * len(item_hashes))
        passage = words.hashes[
            start : min(stop, origin + (window + 3) * len(item_hashes))
        ]
        if MATCH * np.isin(item_hashes, passage).sum() < min_points:
            continue
        points, first, last = smith_waterman(item_hashes, passage)
        if points >= min_points and (not best or points > best[1]):
            best = (
                points / (MATCH * len(item_hashes)),
                points,
                *words.span(text_idx, start + first, start + last),
            )
    return best


class SeedIndex:
    """In-memory index of benchmark items, stored as word hashes with a sorted seed table for lookups."""

    def __init__(
        self, items: pa.Table, word_counts: np.ndarray, criteria: MatchCriteria
    ):
        words = WordSplitter().split(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._criteria = criteria
        self._splitter = WordSplitter()
        self._words = words.hashes
        self._bounds = words.bounds
        seeds, positions = _seeds(words, word_counts, criteria)
        self._seeds = np.sort(seeds)
        self._places = positions[seeds.argsort()].astype(np.int32)

    @cached_property
    def _may_be_seed(self) -> np.ndarray:
        table = np.zeros(1 << (64 - int(FILTER_SHIFT)), bool)
        table[self._seeds >> FILTER_SHIFT] = True
        return table

    def _passages(self, words: Words) -> list[tuple[int, int, int]]:
        """Return sorted (text index, item index, candidate start window) tuples, one per cluster of seed hits."""
        width = self._criteria.seed_words
        ngrams = ngram_hashes(words.hashes, width)
        starts = np.flatnonzero(
            self._may_be_seed[(ngrams >> FILTER_SHIFT).view(np.int64)]
        )
        starts = starts[words.text_of(starts) == words.text_of(starts + width - 1)]
        seeds, hits = expand_ranges(
            *(
                self._seeds.searchsorted(ngrams[starts], side)
                for side in ("left", "right")
            )
        )
        items = self._bounds.searchsorted(self._places[seeds], side="right") - 1
        lengths = self._bounds[items + 1] - self._bounds[items]
        rows = words.text_of(starts[hits])
        windows = (
            starts[hits]
            - words.bounds[rows]
            - (self._places[seeds] - self._bounds[items])
        ) // lengths
        return sorted(set(zip(*(x.tolist() for x in (rows, items, windows)))))

    def matches(self, texts: pa.Array) -> list[tuple[list]]:
        """Return each text's best alignment with every benchmark item it matches."""
        words = self._splitter.split(texts)
        results: list[list] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), passages in groupby(
            self._passages(words), lambda passage: passage[:2]
        ):
            hashes = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
            if match := _find_best_match(
                hashes,
                words,
                text_idx,
                (window for *_, window in passages),
                self._criteria,
            ):
                results[text_idx].append((self._ids[item_idx], *match))
        return [(text_matches,) for text_matches in results]


def _seed_hits(
    docs: DataFrame, items: DataFrame, word_counts: np.ndarray, criteria: MatchCriteria
) -> DataFrame:
    """Return the (`doc`, `item`) pairs that share a seed, with the item's candidate start windows in `stretches`."""
    splitter = WordSplitter()
    width = criteria.seed_words

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = splitter.split(batch["text"])
            seeds, positions = _seeds(words, word_counts, criteria)
            rows = words.text_of(positions)
            position_cols = {
                "offset": positions - words.bounds[rows],
                "length": np.diff(words.bounds)[rows],
            }
            yield pa.record_batch(
                {"run": seeds.view(np.int64), "item": batch["item"].take(rows)}
                | position_cols
            )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = splitter.split(batch["text"])
            starts, rows = expand_ranges(
                words.bounds[:-1], words.bounds[1:] - width + 1
            )
            ngrams = ngram_hashes(words.hashes, width)[starts].view(np.int64)
            yield pa.record_batch(
                {
                    "run": ngrams,
                    "doc": batch["doc"].take(rows),
                    "place": starts - words.bounds[rows],
                }
            )

    seeds = items.select("item", "text").mapInArrow(
        extract_seeds, "run long, item long, offset long, length long"
    )
    ngrams = docs.select("doc", "text").mapInArrow(
        extract_ngrams, "run long, doc long, place long"
    )
    windows = F.sort_array(
        F.collect_set(F.floor((F.col("place") - F.col("offset")) / F.col("length")))
    )
    # Force a sort-merge join: Spark estimates each side's size from its compressed texts and might broadcast it.
    return (
        ngrams.join(seeds.hint("merge"), "run")
        .groupBy("doc", "item")
        .agg(windows.alias("stretches"))
    )


def _find_matches_by_join(
    docs: DataFrame,
    items: DataFrame,
    word_counts: np.ndarray,
    criteria: MatchCriteria,
    part_bytes: int,
) -> DataFrame:
    """Find the matches of each `doc_id` with a shuffle join, so a benchmark of any size stays on the executors."""
    splitter = WordSplitter()
    # IDs may be null or duplicated, so assign surrogate keys and materialize them to keep them stable across reads.
    docs = materialize(
        docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    )
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    hits = _seed_hits(docs, items, word_counts, criteria).join(items, "item")
    # Split each document's candidates into chunks of about `part_bytes` to limit the row size.
    chunk_id = F.floor(
        F.sum(F.octet_length("text")).over(Window.partitionBy("doc").orderBy("item"))
        / part_bytes
    )
    candidate_list = F.collect_list(F.struct("item_id", "text", "stretches")).alias(
        "candidates"
    )
    candidates = (
        hits.withColumn("part", chunk_id).groupBy("doc", "part").agg(candidate_list)
    )

    def align_candidates(
        texts: pa.Array, candidate_lists: pa.Array
    ) -> list[tuple[list]]:
        words = splitter.split(texts)
        results: list[list] = [[] for _ in range(len(texts))]
        for text_idx, text_candidates in enumerate(candidate_lists):
            ids, item_texts, item_windows = text_candidates.values.flatten()
            item_words = splitter.split(item_texts).per_text()
            for item_id, item_hashes, windows in zip(
                ids.to_pylist(), item_words, item_windows.to_pylist()
            ):
                if match := _find_best_match(
                    item_hashes, words, text_idx, windows, criteria
                ):
                    results[text_idx].append((item_id, *match))
        return [(text_matches,) for text_matches in results]

    matches = per_text(align_candidates, MATCHES_SCHEMA, "text", "candidates")[
        "matches"
    ]
    return docs.join(candidates, "doc").select("doc_id", F.inline_outer(matches))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document contains an exact or edited copy of the item.

    `points` is the raw alignment score, `score` is its fraction of the item's maximum, and `start` and `end` are the
    half-open code point range of the match. The corpus is read once to count words and once to search it. Up to
    `part_bytes` of benchmark text, seeds are joined map-side and no documents are shuffled. For larger benchmarks,
    seeds are shuffle-joined with all n-grams of a materialized copy of the texts, which gives the same result.

    Null texts and items shorter than a seed never match. Duplicate items count once. Each document row is searched
    independently, so duplicate rows are reported separately and null IDs as null. Other columns are ignored.
    """
    splitter = WordSplitter()
    word_counts = count_hash_buckets(docs, lambda texts: splitter.split(texts).hashes)
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > part_bytes:
        matches_df = _find_matches_by_join(
            docs, items, word_counts, criteria, part_bytes
        )
    else:
        matches = per_text(
            SeedIndex(items.toArrow(), word_counts, criteria).matches,
            MATCHES_SCHEMA,
            "text",
        )["matches"]
        matches_df = docs.select("doc_id", F.inline_outer(matches))
    return materialize(matches_df.filter(F.col("score").isNotNull()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop documents containing a benchmark item, keeping all columns.

    See `deduplicate_by_id` for how null and duplicate IDs are handled.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_contamination(docs, benchmark, criteria))
