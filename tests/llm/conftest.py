import pytest

from tests.llm.support import generate_text
from tests.support import write_table
from tickwright.llm.corpus import TABLES
from tickwright.sources.inputs import input_path


def write_corpus(data_dir, **tables):
    for name, schema in TABLES.items():
        write_table(input_path(data_dir, name), tables.get(name, []), schema)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with nulls, blank and very long texts, duplicates, boilerplate and non-Latin scripts."""
    item = generate_text(30, "item")
    texts = [
        None,
        "",
        " \t\n\r",
        "\n\n",
        "12 34 !?",
        "a",
        "A\x00b 😀 İ K x",
        "東京は晴れ",
        "x" * 300_000,
    ]
    texts += [
        generate_text(60_000, "long"),
        f"{generate_text(40, 'leak')} {item}",
        generate_text(90, "copy"),
        generate_text(90, "copy").upper(),
    ]
    texts += [generate_text(90, "copy") + " tail", "MIT License"]
    texts += [
        f"{generate_text(30, seed)}\n Accept COOKIES\r\n\naccept cookies"
        for seed in range(10)
    ]
    sources = ["web", None, "books", "é", ""]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (7 * n - 20, text, "ka" if n % 7 else None, sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        labels=[
            (None, 1, 1),
            (1, None, None),
            (8, 0, 1),
            (8, 0, 0),
            (15, 1, 0),
            (10_000, 1, 1),
        ],
        benchmark=[(1, item), (1, item), (None, None), (2, ""), (3, "a")],
        pages=[
            (1, None, None),
            (2, "", ""),
            (3, "no address", "<p>plain"),
            (4, "//a.test", "<div>" * 20_000 + "deep"),
        ],
    )
