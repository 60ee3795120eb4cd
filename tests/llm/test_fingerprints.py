"""Tests for closed syncmers and fingerprint similarity."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tests.support import make_df
from tickwright.llm.batches import SLICE_BYTES
from tickwright.llm.fingerprints import Anchors, Syncmers, fingerprint_texts, likeness

SHORT_SYNCMERS = Syncmers(k=9, s=3)
TEXT = generate_text(1_000, 1)
OTHER = generate_text(1_000, 2)


@given(st.text("abcé", max_size=60).map(str.encode))
def test_anchors_are_kmers_with_minimum_smer_at_either_end(text):
    expected = []
    for start in range(len(text) - SHORT_SYNCMERS.k + 1):
        smer_hashes = SHORT_SYNCMERS.inner_hashes(
            text[start : start + SHORT_SYNCMERS.k]
        ).tolist()
        expected += [start] * (min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]))
    assert SHORT_SYNCMERS.anchors(text)[0].tolist() == expected


def test_anchors_are_context_independent_with_bounded_gaps():
    syncmers = Syncmers()
    prefix = generate_text(60_000, 3).encode()[: SLICE_BYTES - 100]
    standalone = syncmers.anchors(TEXT.encode())
    prefixed = syncmers.anchors(prefix + TEXT.encode())
    after_prefix = prefixed[0] >= len(prefix)
    assert (prefixed[0][after_prefix] - len(prefix)).tolist() == standalone[0].tolist()
    assert prefixed[1][after_prefix].tolist() == standalone[1].tolist()
    assert np.diff(prefixed[0]).max() <= syncmers.k - syncmers.s


@pytest.mark.parametrize(
    "text, other, low, high",
    [
        (TEXT, "A new opening. " + TEXT, 0.98, 1),
        (TEXT, TEXT[3_000:] + TEXT[:3_000], 0.97, 1),
        (TEXT, TEXT[:3_500] + OTHER[:3_500], 0.45, 0.55),
        (TEXT, OTHER, 0, 0),
        ("a" * 1_000, "a" * 500, 0.6, 0.7),
        ("short", "short", 1, 1),
        ("short", "", 0, 0),
    ],
    ids=["shifted", "swapped", "half", "unrelated", "repetitive", "equal", "empty"],
)
def test_similarity_reflects_fraction_of_shared_text(text, other, low, high):
    left, right = (
        Anchors.of(Syncmers().fingerprint(side.encode())) for side in (text, other)
    )
    assert low <= left.likeness(right) == right.likeness(left) <= high


def fingerprint_similarity(text, other):
    left, right = (
        Anchors.of(Syncmers().fingerprint(side.encode())) for side in (text, other)
    )
    return left.likeness(right)


def test_distinguishes_half_overlapping_short_texts_from_unrelated_texts():
    unrelated = generate_text(100, 4).upper()
    for half_length in range(4, 200):
        text = TEXT[half_length : 3 * half_length]
        assert (
            0
            < fingerprint_similarity(text, text[:half_length] + unrelated[:half_length])
            < 1
        )
        assert fingerprint_similarity(text, unrelated[: 2 * half_length]) == 0


def test_texts_with_different_anchor_sets_are_compared_on_shared_set():
    assert all(
        fingerprint_similarity(TEXT[:length], TEXT[: length + 1]) > 0.8
        for length in range(8, 400)
    )


def test_similarity_ignores_unaligned_shared_anchors():
    keys = np.arange(4)
    assert (
        Anchors("a", keys, np.array([10, 20, 30, 40])).likeness(
            Anchors("b", keys, np.array([15, 25, 3, 90]))
        )
        == 0.5
    )


def test_stored_fingerprints_give_same_similarity(spark):
    pairs = [(TEXT, TEXT), (TEXT, TEXT[:4_000]), (None, ""), ("a", "b")]
    result = fingerprint_texts(
        make_df(spark, pairs, "text string, old string"), compare_with=("old",)
    )
    rows = result.withColumn(
        "again", likeness("fingerprint", "old_fingerprint")
    ).collect()
    assert [row.fingerprint == row.old_fingerprint for row in rows] == [
        True,
        False,
        True,
        False,
    ]
    assert (
        [row.near_old for row in rows]
        == [row.again for row in rows]
        == [1, pytest.approx(0.73, abs=0.03), 1, 0]
    )
