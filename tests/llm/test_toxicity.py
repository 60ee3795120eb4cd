"""Tests for toxicity scoring. The insults are made-up words."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    generate_words,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df
from tickwright.llm import queries
from tickwright.llm.toxicity import (
    maximal_segments,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ["blorg", "snarf", "quib", "zonk"]


def reference_maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on the scores to its left and right."""
    segments = [
        (-sum(scores[i : j + 1]), j - i, i, j)
        for i in range(len(scores))
        for j in range(i, len(scores))
    ]
    if not segments or min(segments)[0] >= 0:
        return []
    *_, first, last = min(segments)
    left = reference_maximal_segments(scores[:first], offset)
    right = reference_maximal_segments(scores[last + 1 :], offset + last + 1)
    return [*left, (offset + first, offset + last), *right]


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert [
        (segment.first, segment.last) for segment in maximal_segments(scores)
    ] == reference_maximal_segments(scores)


def insulting(seed):
    rng = random.Random(seed)
    words = generate_words(100, seed)
    for position in rng.sample(range(100), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def train_model(spark, texts, labels, **options):
    labels_df = make_df(spark, list(enumerate(labels)), "doc_id bigint, toxic int")
    return train_toxicity_model(make_docs_df(spark, texts), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    """Train with one toxic text duplicated as a third of the examples; its benign words must not score as toxic."""
    texts = [
        *map(insulting, range(40)),
        *[insulting(0)] * 170,
        *(generate_text(100, seed) for seed in range(40, 340)),
    ]
    return train_model(spark, texts, [1] * 210 + [0] * 300)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Blorg, you snarf blorg"
    second = "zonk QUIB"
    text = f"{'calm words ' * 10_000} {first} {'more calm words ' * 10_000} {second}"
    [row] = score_toxicity(make_docs_df(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.5 and row.passages[0].p_value < row.passages[1].p_value


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_detects_sparse_insults_in_very_long_text(spark, model, length):
    words = generate_words(length, "scattered")
    clean_text = " ".join(words)
    words[length // 10 :: length // 5] = [*INSULTS, INSULTS[0]]
    clean_row, toxic_row = (
        score_toxicity(make_docs_df(spark, [clean_text, " ".join(words)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert toxic_row.score > 0.5 and clean_row.score < 0.1


def test_clean_texts_score_low_regardless_of_length(spark, model):
    texts = [
        None,
        "",
        generate_text(100, 0),
        generate_text(50_000, "long"),
        insulting("new"),
    ]
    *clean_rows, toxic_row = (
        score_toxicity(make_docs_df(spark, texts), model).orderBy("doc_id").collect()
    )
    assert all(0 < row.score < 0.1 and not row.passages for row in clean_rows)
    assert toxic_row.score > 0.9


@pytest.mark.parametrize("toxic", [[], [0, 0], [None, 7]])
def test_predicts_non_toxic_without_positive_training_examples(spark, toxic):
    model = train_model(spark, ["blorg blorg", "fine"], toxic)
    assert score_toxicity(make_docs_df(spark, ["blorg"]), model).first().score < 0.5


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    predictions = [
        [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in labels
            if row["toxic"] == true_label
        ]
        for true_label in (0, 1)
    ]
    assert np.mean(predictions[1]) >= 0.6 and np.mean(predictions[0]) <= 0.03
