"""Tests for benchmark decontamination, using synthetic benchmark items and leaks."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    make_docs_df,
    generate_words,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows
from tickwright.llm import queries
from tickwright.llm.corpus import TABLES
from tickwright.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)

ITEM = generate_words(40, "item")
LONG_ITEM = generate_words(300, "long item")
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(WORDS, WORDS)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, first, last = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


def embed_in_text(words, seed):
    return f"{generate_text(200, seed)} {' '.join(words)} {generate_text(200, -seed)}"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        " ".join(ITEM),
        " ".join(LONG_ITEM),
        "tiny but whole item",
        "too short",
        None,
    ]
    return make_df(spark, list(enumerate(items)), TABLES["benchmark"])


@pytest.mark.parametrize("part_bytes", [10**6, 1_000])
def test_detects_edited_copies_and_ignores_incidental_overlap(
    spark, benchmark, part_bytes
):
    copies = [
        (0, ITEM),
        (0, [f"{word.upper()},\n" for word in ITEM]),
        (0, ["other" if n % 5 == 4 else word for n, word in enumerate(ITEM)]),
        (0, [word for n, word in enumerate(ITEM) if n % 6]),
        (0, [word + " really" * (n % 4 == 0) for n, word in enumerate(ITEM)]),
        (0, ITEM[20:] + ITEM[:20]),
        (1, LONG_ITEM[100:110]),
        (2, ["Tiny,", "but", "whole", "item!"]),
    ]
    clean = [
        ITEM[:8],
        sorted(ITEM),
        LONG_ITEM[:9],
        ["tiny", "but", "whole"],
        ["too", "short"],
        [],
    ]
    texts = [
        embed_in_text(words, seed)
        for seed, words in enumerate([words for _, words in copies] + clean, 1)
    ]
    matches = (
        find_contamination(make_docs_df(spark, texts), benchmark, part_bytes=part_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.item_id) for row in matches] == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(copies)
    ]
    assert (matches[0].score, texts[0][matches[0].start : matches[0].end]) == (
        1,
        " ".join(ITEM),
    )


def test_partitioned_benchmark_returns_same_matches_in_two_corpus_scans(
    spark, benchmark
):
    leaks = [
        embed_in_text(ITEM, 1),
        embed_in_text(LONG_ITEM[50:] + ITEM[:30] + ITEM, 2),
        " ".join(ITEM[5:]),
    ]
    rows = [
        (1, leaks[0]),
        (1, leaks[0]),
        (1, leaks[1]),
        (None, leaks[2]),
        (2, None),
        (3, "a"),
        (4, generate_text(50, 4)),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matches = find_contamination(
        docs.mapInArrow(count_rows_read, docs.schema), benchmark, part_bytes=500
    ).collect()
    assert rows_read.value == 2 * len(rows)
    assert len(matches) == 5 and Counter(matches) == Counter(
        find_contamination(docs, benchmark).collect()
    )


def test_detects_widely_leaked_item_without_matching_across_documents(spark, benchmark):
    texts = [" ".join(ITEM[start : start + 8]) for start in (0, 8, 16)] + [
        " ".join(ITEM)
    ] * 500
    assert sorted(
        collect_rows(drop_contaminated(make_docs_df(spark, texts), benchmark), "doc_id")
    ) == [(0,), (1,), (2,)]


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in row["text"].lower()).split()
        )

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_sample_rows(sample_dir, "benchmark")
    }
    docs = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item_text in items.items()
        if item_text in text
    ]
    assert (
        sorted(
            collect_rows(
                queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
            )
        )
        == sorted(expected)
        != []
    )
