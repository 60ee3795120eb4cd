"""Tests for license scanning."""

import re

import pytest

from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    generate_text,
    read_sample_rows,
)
from tickwright.llm import queries
from tickwright.llm.license_templates import BASE_NAMES, NOTICES
from tickwright.llm.licenses import Template, scan_licenses
from tickwright.operators import joins

MIT_WORDS = re.findall(r"\w+", NOTICES[0][1])


def collect_spans(spark, texts, *templates):
    rows = (
        scan_licenses(make_docs_df(spark, texts), *templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.label, *span[:2], round(span.similarity, 2)) for span in row.spans]
        for row in rows
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_matches_every_occurrence_of_license_name(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    cases = {
        "MIT-License, mit\n_license_": [("mit", 0, 1, 1), ("mit", 2, 3, 1)],
        "the Lesser General Public License": [("lgpl", 1, 4, 1), ("gpl", 2, 4, 1)],
        "mit mit license mit": [("mit", 1, 2, 1)],
        "admit license; mit licenses; mit license; mİt license; general public; lesser general public": [],
    }
    assert collect_spans(spark, list(cases)) == list(cases.values())


def test_matches_edited_notice_as_one_span_and_ignores_scrambled_notice(spark):
    edited = (
        MIT_WORDS[:15]
        + ["kindly", "and", "gladly"]
        + MIT_WORDS[15:40]
        + MIT_WORDS[45:60]
        + ["those"]
        + MIT_WORDS[61:]
    )
    triples = [MIT_WORDS[start : start + 3] for start in range(0, len(MIT_WORDS), 3)]
    swapped = sum(
        (triples[n + 1] + triples[n] for n in range(0, len(triples) - 1, 2)), []
    )
    bodies = [MIT_WORDS, edited, MIT_WORDS + MIT_WORDS, MIT_WORDS[:20], swapped]
    span_end = 100 + len(MIT_WORDS) - 1
    assert collect_spans(
        spark,
        [
            f"{generate_text(100, 1)} {' '.join(body)} {generate_text(9, 2)}"
            for body in bodies
        ],
    ) == [
        [("mit", 100, span_end, 1)],
        [("mit", 100, span_end - 2, round(1 - 9 / len(MIT_WORDS), 2))],
        [
            ("mit", 100, span_end, 1),
            ("mit", span_end + 1, span_end + len(MIT_WORDS), 1),
        ],
        [],
        [],
    ]


def test_every_notice_matches_its_own_template(spark):
    result = collect_spans(spark, [notice for _, notice in NOTICES])
    for (label, notice), spans in zip(NOTICES, result):
        assert (label, 0, len(re.findall(r"\w+", notice)) - 1, 1) in spans


def test_custom_templates(spark):
    assert collect_spans(spark, ["a Copyleft b"], [Template("free", "copyleft")]) == [
        [("free", 1, 1, 1)]
    ]
    with pytest.raises(ValueError, match="distinct words"):
        collect_spans(spark, ["a"], [Template("none", "?!")])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_matches_brute_force_search_for_base_names(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = collect_by_id(queries.license_labels(spark, folder))
    names = [(label, name.lower().encode().split()) for label, name in BASE_NAMES]
    for doc in read_sample_rows(folder, "documents"):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (doc["text"] or "").encode().lower())
        matches = {
            start: label
            for label, name in names
            for start in range(len(words))
            if words[start : start + len(name)] == name
        }
        labels = ",".join(sorted(set(matches.values())))
        expected = [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        ]
        assert list(result[doc["doc_id"]].values())[1:6] == expected
    assert any(row["n_base"] for row in result.values())
