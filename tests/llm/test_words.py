"""Tests for batch slicing, word splitting and deduplication by ID."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_docs_df, generate_text
from tests.support import make_df, collect_rows
from tickwright.llm.batches import SLICE_BYTES, as_strings, balanced_ranges
from tickwright.llm.corpus import deduplicate_by_id
from tickwright.llm.frequencies import bucket_index, count_hash_buckets
from tickwright.llm.words import WhitespaceSplitter, WordSplitter

BY_SPACE = WhitespaceSplitter()
BY_LETTERS = WordSplitter()


@given(st.lists(st.integers(0, 30)), st.integers(1, 25))
def test_balanced_ranges_partition_input_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice] for batch_slice in balanced_ranges(np.array(sizes), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= limit or len(batch) == 1 for batch in batches)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x00 😀.", max_size=20), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    hashes = BY_SPACE.split(pa.array(texts, pa.string())).per_text()
    assert list(map(len, hashes)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), np.concatenate(hashes).tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_splits_alphanumeric_words_in_any_case_and_script():
    text = "«Ünï-2» ünÏ 東京x"
    words = BY_LETTERS.split(pa.array(["", text]))
    assert [text[slice(*words.span(1, index, index))] for index in range(6)] == [
        "Ünï",
        "2",
        "ünÏ",
        "東",
        "京",
        "x",
    ]
    assert words.hashes[0] == words.hashes[2]


def test_word_hash_is_independent_of_position_in_long_text():
    long_word = "y" * (SLICE_BYTES + 5)
    hashes = BY_LETTERS.split(
        pa.array([f"word {long_word} {generate_text(60_000, 1)} {long_word} word"])
    ).hashes
    assert hashes[:2].tolist() == hashes[:-3:-1].tolist()


def test_invalid_utf8_bytes_are_replaced():
    # The byte sequence is corrupted on purpose.
    assert as_strings(pa.array([b"a\xffb", None]).view(pa.string())) == ["a�b", ""]


def test_hash_buckets_count_all_words_across_partitions(spark):
    texts = [generate_text(200, seed) for seed in range(20)]
    splitter = WordSplitter()
    counts = count_hash_buckets(
        make_docs_df(spark, [*texts, None]).repartition(4),
        lambda texts: splitter.split(texts).hashes,
    )
    expected = Counter(re.findall(r"\w+", " ".join(texts)))
    assert counts.sum() == expected.total()
    assert (
        counts[bucket_index(BY_LETTERS.split(pa.array(list(expected))).hashes)]
        >= list(expected.values())
    ).all()


def test_deduplicate_by_id_returns_unique_non_null_ids(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 1, "b"),
        ("x", None, "c"),
        ("x", 2, None),
        ("x", 2, None),
        ("x", 3, ""),
    ]
    docs_df = deduplicate_by_id(
        make_df(spark, rows, "rank string, doc_id bigint, text string")
    )
    assert sorted(collect_rows(docs_df, "doc_id", "text", "rank")) == [
        (1, "b", "z"),
        (2, None, "x"),
        (3, "", "x"),
    ]
