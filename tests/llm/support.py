"""Synthetic documents and helpers for the corpus tests."""

import os
import random

import duckdb
import pyarrow.parquet as pq

from tests.support import make_df
from tickwright.llm.corpus import TABLES
from tickwright.sources.inputs import input_path

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ma mi no ra ru sa ta te yo".split(),
    "gr": "grö brü sch tz ung eit pf ach st lich".split(),
    "el": "él eau ou qué lle ç ien oi eux pré".split(),
}


def generate_words(count, seed, language="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count, seed, language="ka"):
    return " ".join(generate_words(count, seed, language))


def make_docs_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_id(df, key="doc_id"):
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
