"""End-to-end tests for the corpus pipeline, and checks on query plans that matter at scale."""

import re

import pytest

import corpus_pipeline
from tests.llm.conftest import write_corpus
from tests.llm.support import make_docs_df, generate_text
from tests.support import collect_rows
from tickwright.llm import licenses, mixing, queries
from tickwright.sources.scratch import materialize


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    clean_texts = [
        generate_text(100, seed, "gr" if seed % 2 else "ka") for seed in range(40)
    ]
    texts = [f"{text}\nSubscribe now" for text in clean_texts]
    texts += [
        "404 - 500",
        clean_texts[0] + " again",
        clean_texts[1],
        f"{generate_text(80, 'leak')} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "gr" if doc_id % 2 else "ka", "web", len(text))
        for doc_id, text in enumerate(texts[:40])
    ]
    rows += [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in enumerate(texts[40:], 40)
    ]
    mixed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    )
    assert [
        (row.doc_id, row.text, row.n_chars)
        for row in mixed_df.orderBy("doc_id").collect()
    ] == [(doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)]


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_drops_boilerplate_only_documents(spark, plan):
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, make_docs_df(spark, ["menu\n"] * 9 + ["menu\nown", ""]), ""
    )
    assert plan(cleaned_df).count("ArrowEvalPython") == 1
    assert sorted(collect_rows(cleaned_df)) == [(9, "own", 3), (10, "", 0)]


@pytest.mark.parametrize(
    "module, query", [(licenses, queries.license_labels), (mixing, queries.source_mix)]
)
def test_license_scans_and_mixing_stay_in_the_jvm(
    spark, odd_corpus_dir, monkeypatch, plan, module, query
):
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(query(spark, odd_corpus_dir))
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(map(plan, captured_dfs))
    )


@pytest.mark.parametrize(
    "query", [queries.main_texts, queries.deduplicated_lines, queries.token_counts]
)
def test_texts_are_not_shuffled(spark, odd_corpus_dir, plan, query):
    physical_plan = plan(query(spark, odd_corpus_dir))
    assert (
        len(re.findall(r"\bExchange", physical_plan)),
        physical_plan.count("ArrowEvalPython"),
    ) == (0, 1)
