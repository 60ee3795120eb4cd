"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    generate_words,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_rows
from tickwright.llm import components, queries
from tickwright.llm import jaccard_join as join_module
from tickwright.llm.jaccard_join import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    jaccard_join,
)
from tickwright.llm.set_relations import Tile
from tickwright.operators import joins


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sampled_from([30, 50, 80, 100]),
)
def test_tile_finds_exactly_the_pairs_meeting_threshold(sets, percent):
    sets.sort(key=len)
    tile = Tile(
        [np.array(sorted(tokens), np.uint64) for tokens in sets],
        np.ones(len(sets), bool),
        percent,
    )
    matches = tile.answers(
        {probe: tile.candidates(probe)[0] for probe in range(len(sets))}
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert (
        sorted(
            (neighbor, probe) for probe, neighbors in matches for neighbor in neighbors
        )
        == expected
    )


@given(st.permutations(range(30)), st.integers(2, 28))
def test_connected_components_label_shuffled_chains_with_minimum_node(
    order, split_index
):
    chains = order[:split_index], order[split_index:]
    nodes, component_ids = components.local_connected_components(
        np.array([pair for chain in chains for pair in pairwise(chain)]).T
    )
    assert dict(zip(nodes, component_ids)) == {
        node: min(chain) for chain in chains for node in chain
    }


def brute_force_jaccard_join(texts, width, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    roots, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged_roots = roots[a], roots[b]
            roots = [
                min(merged_roots) if root in merged_roots else root for root in roots
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), roots, link_counts)
    )


def generate_near_duplicates():
    """Generate texts by applying small edits to earlier ones, so that many pairs fall near the similarity threshold."""
    rng = random.Random(5)
    texts = [generate_words(length, length) for length in (1, 4, 5, 9, 20, 60, 61, 150)]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = generate_words(
                rng.randint(0, 3), rng.randint(0, 30)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + [None, "", " "]


@pytest.mark.parametrize(
    "width, percent, block_shingles",
    [(5, 80, BLOCK_SHINGLES), (5, 80, 6_000), (2, 55, 20_000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_shingles
):
    if block_shingles < 10_000:
        # With the smallest block size, also exercise the code paths for tables too large to broadcast.
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(components, "EDGES_PER_TASK", 0)
    texts = generate_near_duplicates()
    result = jaccard_join(make_docs_df(spark, texts), width, percent, block_shingles)
    assert sorted(collect_rows(result)) == brute_force_jaccard_join(
        texts, width, percent
    )


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(5, 80, 1_000), (2, 55, 3_000)]
)
def test_components_without_link_counts_match_brute_force(
    spark, width, percent, block_shingles
):
    texts = generate_near_duplicates()
    result = jaccard_join(
        make_docs_df(spark, texts), width, percent, block_shingles, count_links=False
    )
    assert sorted(collect_rows(result)) == [
        row[:3] for row in brute_force_jaccard_join(texts, width, percent)
    ]


def test_tile_replication_is_bounded_for_large_cluster(spark, monkeypatch):
    assignment_counts = []
    original_join_tiles = join_module._join_tiles

    def spy_join_tiles(members, *args):
        assignment_counts.append(members.select("doc_id", "other").distinct().count())
        return original_join_tiles(members, *args)

    monkeypatch.setattr(join_module, "_join_tiles", spy_join_tiles)
    texts = [
        f"{generate_text(100, 'group')} visitor{doc_id}" for doc_id in range(2_000)
    ]
    result = jaccard_join(
        make_docs_df(spark, texts), block_shingles=25_000, count_links=False
    )
    assert set(collect_rows(result, "component_id")) == {(0,)}
    assert sum(assignment_counts) <= 3 * len(texts)


def test_threshold_is_inclusive_and_transitive_duplicates_keep_lowest_id(spark):
    words = generate_words(129, 1)
    texts = [
        " ".join(words[: n_shingles + 4]) for n_shingles in (100, 125, 80, 64, 51)
    ] + [generate_text(50, 2)]
    deduplicated = drop_near_duplicates(make_docs_df(spark, texts))
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated).items()
    } == {n: texts[n] for n in (0, 4, 5)}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        queries.near_duplicates(spark, folder).toArrow(),
        run_sql(folder, queries.NEAR_DUPLICATES_SQL),
    )
