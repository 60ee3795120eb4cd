"""Tests for the minimal perfect hash and the line deduplication built on it."""

import numpy as np
import pytest

from tests.llm.support import make_docs_df, generate_text, run_sql
from tests.support import assert_same_rows, collect_rows
from tickwright.llm import line_dedup, queries
from tickwright.llm.line_dedup import (
    MAX_SHIPPED_KEYS,
    build_line_index,
    drop_common_lines,
)
from tickwright.llm.perfect_hash import CountTable


@pytest.mark.parametrize("size", [1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect_and_rejects_unknown_keys(size):
    high, low, unknown_low = np.random.default_rng(size).integers(
        0, 2**64, (3, size), np.uint64
    )
    high[: size // 2] = high[0]
    table = CountTable.from_bytes(
        CountTable.build(high, low, np.arange(size) + 1).to_bytes()
    )
    assert sorted(table.places(high, low)) == list(range(size))
    assert table.lookup(high, low).tolist() == list(range(1, size + 1))
    assert not table.lookup(high, unknown_low).any()
    assert table.bits.nbytes * 8 < 3.5 * size + 512


@pytest.mark.parametrize(
    "max_shipped_keys", [MAX_SHIPPED_KEYS, 0], ids=["in place", "at the shards"]
)
def test_drops_lines_meeting_document_frequency_threshold(
    spark, monkeypatch, max_shipped_keys
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 3)
    cases = [
        ("own\n MENU\t\r\n\nmenu", ("own\n", 4, 2)),
        ("Menu", ("", 1, 1)),
        ("twice\ntwice\nmenu\n \ntwice", ("twice\ntwice\n \ntwice", 5, 1)),
        ("É\n\ntwice", ("É\n\ntwice", 3, 0)),
        ("é\n menu", ("é\n menu", 2, 0)),
        ("é\n", ("é\n", 2, 0)),
        ("", ("", 1, 0)),
        (None, ("", 1, 0)),
    ]
    docs = make_docs_df(spark, [text for text, _ in cases]).selectExpr(
        "*", "1 AS key", "2 AS numbers"
    )
    cleaned = drop_common_lines(docs, 3, max_shipped_keys=max_shipped_keys).orderBy(
        "doc_id"
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_rows(cleaned, "text", "n_lines", "n_dropped") == [
        expected for _, expected in cases
    ]


def test_full_line_index_is_reusable_across_thresholds_and_documents(spark):
    lines = [generate_text(3, seed) for seed in range(40)]
    index = build_line_index(
        make_docs_df(spark, ["\n".join(lines[:count]) for count in range(1, 41)]),
        shard_keys=5,
    )
    assert (index.n_keys, index.n_shards) == (40, 8)
    for threshold in (1, 25):
        cleaned = drop_common_lines(
            make_docs_df(spark, ["\n".join([*lines, "new"])]), threshold, index
        )
        assert cleaned.first().text.split("\n") == [*lines[41 - threshold :], "new"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_sql(folder, queries.DEDUPLICATED_LINES_SQL)
    assert_same_rows(queries.deduplicated_lines(spark, folder).toArrow(), expected)
