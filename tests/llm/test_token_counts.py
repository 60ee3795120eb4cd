"""Tests that token counts match those from encoding each text without splitting it."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.support import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    vocabulary_path,
)
from tickwright.llm import queries
from tickwright.llm.token_counts import TokenCounter

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [" "] * 8 + [
    *"\n\t\r  \x1c\x85\x00▁'.1é́東😀",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "  ",
]


@cache
def whole_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def forgetful_counter(name):
    return TokenCounter(vocabulary_path(name), batch_bytes=100, remembered_bytes=500)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_preserves_token_counts(name, texts):
    expected = [(len(text.encode()), whole_counter(name)(text)) for text in texts]
    assert forgetful_counter(name).count(pa.array(texts)) == expected


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_texts_with_and_without_spaces(name):
    texts = [generate_text(20_000, 1), "東京。" * 5_000]
    counts = forgetful_counter(name).count(pa.array(texts))
    assert [n_tokens for _, n_tokens in counts] == list(map(whole_counter(name), texts))


def test_text_is_not_split_when_tokens_span_spaces(tmp_path):
    # A synthetic vocabulary that encodes any text as a single token.
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        path := str(tmp_path / "whole.json")
    )
    assert TokenCounter(path).count(pa.array(["three short words"])) == [(17, 1)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_counts_tokens_for_every_document(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {}
    for doc in read_sample_rows(folder, "documents"):
        n_tokens = whole_counter(queries.VOCABULARY)(text := doc["text"] or "")
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        )
    rows_by_id = collect_by_id(queries.token_counts(spark, folder))
    assert {
        doc_id: tuple(row.values()) for doc_id, row in rows_by_id.items()
    } == expected
