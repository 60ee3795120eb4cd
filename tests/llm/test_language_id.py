"""Tests for language identification on synthetic languages and held-out sample documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows
from tickwright.llm import queries
from tickwright.llm.language_id import (
    MIN_CONFIDENCE,
    identify_languages,
    train_language_model,
)

# The classes are imbalanced: one language has ten times as many examples as each of the others.
EXAMPLES = [
    (generate_text(40, n, lang), lang)
    for lang in SYLLABLES
    for n in range(400 if lang == "ka" else 40)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        [*EXAMPLES, (None, "xx"), ("123", "yy"), ("text", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=150)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (generate_text(length, "new", lang).upper(), lang)
        for lang in SYLLABLES
        for length in (3, 30, 50_000)
    ]
    predictions = identify_languages(
        make_docs_df(spark, [text for text, _ in cases]), model
    ).orderBy("doc_id")
    assert collect_rows(predictions, "lang_pred", "rejected") == [
        (lang, False) for _, lang in cases
    ]


def test_prediction_uses_full_text(model):
    [(lang, _, _)] = model.predict(
        pa.array([f"{generate_text(3_000, 1, 'gr')} {generate_text(20_000, 2, 'el')}"]),
        MIN_CONFIDENCE,
    )
    assert lang == "el"


def test_rejects_texts_without_letters_or_in_unseen_script(model):
    predictions = model.predict(
        pa.array([None, "", "12 ?! 😀", "это совсем другой язык " * 200, "東京は晴れ"]),
        MIN_CONFIDENCE,
    )
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert all(lang in SYLLABLES and rejected for lang, _, rejected in predictions[3:])


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    flipped_labels = {"ka": "gr", "gr": "ka"}
    rows = [
        (generate_text(30, n, lang), lang if n % 5 else flipped_labels[lang])
        for lang in flipped_labels
        for n in range(600)
    ]
    noisy_model = train_language_model(make_df(spark, rows, "text string, lang string"))
    predictions = noisy_model.predict(
        pa.array([generate_text(30, f"new {n}", "ka") for n in range(100)]),
        MIN_CONFIDENCE,
    )
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        0.8, abs=0.08
    )


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = train_language_model(labelled.repartition(5), max_examples=150)
    assert retrained_model.languages == sorted(SYLLABLES)
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_model_without_training_data_rejects_only_texts_without_letters(labelled):
    empty_model = train_language_model(labelled.limit(0))
    assert empty_model.predict(pa.array(["text", "1"]), MIN_CONFIDENCE) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    predictions = collect_by_id(queries.languages(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in predictions.values()]) < 0.01
