"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import collect_by_id, generate_text, read_sample_rows
from tests.support import make_df, collect_rows
from tickwright.llm import queries
from tickwright.llm.mixing import MixConfig, mix_documents, plan_mix, sainte_lague

RECIPE = MixConfig(block_words=4, shard_words=2_000)
WEIGHTS = {"big": 1.0, "small": 5.0, None: 2.0, "unwanted": 0.0}


def reference_sainte_lague(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_targets(sizes, weights):
    """Allocate the word budget by weight, capping each source at three epochs and redistributing the excess."""
    targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        shares = {source: scale * weights[source] for source in uncapped_sources}
        targets |= {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
    return dict.fromkeys(sizes, 0) | targets


def test_sainte_lague_matches_reference(spark):
    rng = random.Random(1)
    cases = [
        (
            rng.choices([1, 1, 3, 5, 9, 40, 1_000], k=rng.randint(1, 9)),
            rng.randint(0, 60),
        )
        for _ in range(300)
    ]
    rows = [
        (n, i, float(vote), total_seats)
        for n, (votes, total_seats) in enumerate(cases)
        for i, vote in enumerate(votes)
    ]
    result_df = sainte_lague(
        make_df(spark, rows, "shard bigint, source_id int, target double, house bigint")
    )
    assert [seats for *_, seats in sorted(collect_rows(result_df))] == sum(
        (reference_sainte_lague(*case) for case in cases), []
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = (
        ["big"] * 400 + ["small"] * 30 + [None] * 100 + ["unwanted", "unweighed"] * 5
    )
    rows = [
        (doc_id, generate_text(doc_id % 90, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    weights_df = make_df(spark, list(WEIGHTS.items()), "source string, weight double")
    return (
        rows,
        make_df(spark, rows, "doc_id bigint, text string, source string"),
        weights_df,
    )


def test_shards_meet_quotas_and_match_source_text(corpus):
    rows, docs_df, weights_df = corpus
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = reference_targets(sizes, WEIGHTS)
    mix = plan_mix(docs_df, weights_df, RECIPE)
    assert targets["small"] == 3 * sizes["small"]

    shards = defaultdict(Counter)
    usage_counts = Counter()
    for chunk in mix_documents(docs_df, weights_df, RECIPE).collect():
        span = slice(chunk.first_word, chunk.first_word + chunk.n_words)
        assert chunk.text.split() == rows[chunk.doc_id][1].split()[span] != []
        shards[chunk.shard][chunk.source] += chunk.n_words
        usage_counts.update(
            (chunk.doc_id, chunk.epoch, position)
            for position in range(span.start, span.stop)
        )
    assert set(usage_counts.values()) == {1} and {
        epoch for _, epoch, _ in usage_counts
    } == {0, 1, 2}
    for source, shard, blocks in mix.quotas.collect():
        assert 0 <= blocks * mix.block_words - shards[shard][source] < mix.block_words
    for shard in range(len(shards) - 1):
        assert shards[shard].total() == RECIPE.shard_words
        for source, target in targets.items():
            expected_words = RECIPE.shard_words * target / sizes.total()
            assert shards[shard][source] == pytest.approx(
                expected_words, abs=2 * mix.block_words
            )
    for source, target in targets.items():
        assert sum(counts[source] for counts in shards.values()) == pytest.approx(
            target, abs=mix.block_words
        )


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    _, docs_df, weights_df = corpus
    baseline, repartitioned, reseeded = (
        sorted(
            collect_rows(
                plan_mix(df, weights_df, MixConfig(share=0.3, seed=seed)).placements
            )
        )
        for df, seed in [(docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_source_mix_query_meets_targets_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows_by_id = collect_by_id(queries.source_mix(spark, folder))
    docs = read_sample_rows(folder, "documents")
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert (
            row["size"] == len((doc["text"] or "").encode().split())
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sizes[doc["source"]] += row["size"]
        sampled_words[doc["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.002, abs=1)
