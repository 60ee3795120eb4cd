"""Tests that every operator and stage handles empty tables, null IDs, duplicate rows and column name collisions."""

import ast
import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import generate_text, vocabulary_path
from tests.support import make_df, collect_rows
from tickwright import llm
from tickwright.llm import queries
from tickwright.llm.corpus import TABLES, read_table
from tickwright.llm.decontamination import find_contamination
from tickwright.llm.fingerprints import fingerprint_texts
from tickwright.llm.html_extraction import extract_main_text
from tickwright.llm.jaccard_join import jaccard_join
from tickwright.llm.language_id import identify_languages, train_language_model
from tickwright.llm.licenses import scan_licenses
from tickwright.llm.line_dedup import drop_common_lines
from tickwright.llm.mixing import round_robin_weights, plan_mix
from tickwright.llm.token_counts import count_tokens
from tickwright.llm.toxicity import score_toxicity, train_toxicity_model

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
} | {"pipeline": corpus_pipeline.run}

TEXT = generate_text(30, "item")
ROWS = [(1, TEXT, "ka", "a", 0)] * 2 + [
    (1, "else", "ka", "b", 0),
    (None, TEXT, None, None, None),
    (2, *[None] * 4),
]
ROWS += [(3, generate_text(20, 3), "ka", None, 0)]
# Operator name -> (callable, expected output row count for ROWS).
OPERATORS = {
    "html": (
        lambda df, _: extract_main_text(
            df.withColumns({"html": "text", "url": "source"})
        ),
        6,
    ),
    "decontamination": (
        lambda df, load_table: find_contamination(df, load_table("benchmark")),
        3,
    ),
    "languages": (lambda df, _: identify_languages(df, train_language_model(df)), 6),
    "toxicity": (
        lambda df, load_table: score_toxicity(
            df, train_toxicity_model(df, load_table("labels"))
        ),
        6,
    ),
    "lines": (lambda df, _: drop_common_lines(df, 2), 6),
    "fingerprints": (lambda df, _: fingerprint_texts(df), 6),
    "tokens": (lambda df, _: count_tokens(df, vocabulary_path(queries.VOCABULARY)), 6),
    "licenses": (lambda df, _: scan_licenses(df), 3),
    "jaccard": (lambda df, _: jaccard_join(df), 3),
    "mixing": (lambda df, _: plan_mix(df, round_robin_weights(df)).documents, 3),
}
STAGE_ROWS = {
    "language_id": 5,
    "line_dedup": 6,
    "jaccard_join": 3,
    "decontamination": 2,
    "mixing": 3,
}


def with_conflicting_columns(df):
    """Add a column for every name that could collide with an internal column of the corpus code."""
    trees = [
        ast.parse(path.read_text()) for path in Path(llm.__file__).parent.glob("*.py")
    ]
    literals = [
        node.value
        for tree in trees
        for node in ast.walk(tree)
        if isinstance(node, ast.Constant)
    ]
    names = {
        value
        for value in literals
        if isinstance(value, str) and re.fullmatch("[a-z_]{3,}", value)
    } | {"rejected", "a.b"}
    return df.withColumns(
        {name: F.lit("extra") for name in sorted(names - set(df.columns))}
    )


def submit_concurrently(jobs):
    """Run jobs concurrently, since small jobs leave cores idle, and return their futures by name."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_corpus_dir):
    return submit_concurrently(
        {
            name: lambda run=run: collect_rows(run(spark, empty_corpus_dir))
            for name, run in QUERIES.items()
        }
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_corpus_dir):
    docs_df = with_conflicting_columns(make_df(spark, ROWS, TABLES["documents"]))

    def load_table(name):
        return with_conflicting_columns(read_table(spark, odd_corpus_dir, name))

    operator_jobs = {
        ("operator", name): lambda run=run: run(docs_df, load_table).toArrow()
        for name, (run, _) in OPERATORS.items()
    }
    stage_jobs = {
        ("stage", name): lambda stage=stage: stage(
            spark, docs_df, odd_corpus_dir
        ).toArrow()
        for name, stage in corpus_pipeline.STAGES
    }
    return docs_df.columns, submit_concurrently(operator_jobs | stage_jobs)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_rows(on_odd_rows, name):
    result = on_odd_rows[1]["operator", name].result()
    assert result.num_rows == OPERATORS[name][1]
    assert len(set(result.column_names)) == result.num_columns


@pytest.mark.parametrize("name", STAGE_ROWS)
def test_stages_preserve_columns_for_edge_case_rows(on_odd_rows, name):
    columns, futures = on_odd_rows
    result = futures["stage", name].result()
    assert result.num_rows == STAGE_ROWS[name]
    assert sorted(result.column_names) == sorted(columns)
    assert {
        value
        for name in ("score", "rejected", "row", "a.b")
        for value in result[name].to_pylist()
    } == {"extra"}


def test_queries_handle_edge_case_texts(spark, odd_corpus_dir):
    pages_df = queries.main_texts(spark, odd_corpus_dir).orderBy("page_id")
    assert collect_rows(pages_df, "text", "n_chars") == [
        ("", 0),
        ("", 0),
        ("plain", 5),
        ("deep", 4),
    ]
    assert collect_rows(
        queries.benchmark_leaks(spark, odd_corpus_dir), "doc_id", "item_id"
    ) == [(50, 1)]
    languages = collect_rows(
        queries.languages(spark, odd_corpus_dir).orderBy("doc_id"), "lang_pred"
    )
    assert languages == [("und",)] * 5 + [("ka",)] * 20
    assert (
        queries.toxicity_scores(spark, odd_corpus_dir)
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 25
    )
