"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram shared by a document and a template votes for a diagonal: its document position minus its template
position. An exact copy of the template puts all its votes on one diagonal, while an edited copy spreads them over a few
nearby diagonals. These are merged into a candidate span, which is then verified by word-level edit distance.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.corpus import deduplicate_by_id
from tickwright.llm.license_templates import BASE_NAMES, NOTICES, OTHER_NAMES
from tickwright.operators.joins import broadcast_if_small
from tickwright.sources.scratch import materialize

# A word is a run of any characters except ASCII punctuation, whitespace and control characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
# Maximum gap between merged diagonals, as a fraction of the template's word count.
DRIFT = 0.2
NOTICE_SIMILARITY = 0.6
# Templates are limited because they are broadcast, and verification encodes each distinct word as one character.
MAX_TEMPLATE_BYTES = 4_000_000
MAX_DISTINCT_WORDS = 2_000


class Template(NamedTuple):
    """Reference text for a license label. With a `min_similarity` of 1, each exact match is a separate span."""

    label: str
    text: str
    min_similarity: float = 1.0
    is_base: bool = False


TEMPLATES = (
    *(Template(label, name, is_base=True) for label, name in BASE_NAMES),
    *(Template(label, name) for label, name in OTHER_NAMES),
    *(Template(label, notice, NOTICE_SIMILARITY) for label, notice in NOTICES),
)


def _words(text: Column) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if (
        not templates
        or sum(len(template.text.encode()) for template in templates)
        > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"need at least one template, and at most {MAX_TEMPLATE_BYTES} bytes of them"
        )
    rows = F.array(
        *(
            F.struct(*map(F.lit, (index, *template)))
            for index, template in enumerate(templates)
        )
    )
    table = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("template", *Template._fields)
    )
    table = table.withColumn("wording", _words(F.col("text"))).drop("text")
    return table.withColumns(
        {"length": F.size("wording"), "vocabulary": F.array_distinct("wording")}
    )


def _explode_ngrams(df: DataFrame, words_col: str, width: int, *kept: str) -> DataFrame:
    """Explode a word array into one `gram` of `width` words per `position`, padded with nulls past the end."""
    shifted = [
        F.slice(words_col, offset + 1, F.size(words_col)).alias(f"word{offset}")
        for offset in range(width)
    ]
    return df.select(
        *kept, F.posexplode(F.arrays_zip(*shifted)).alias("position", "gram")
    )


def _gram_hash(width: int) -> Column:
    return F.xxhash64(*(F.col("gram")[f"word{offset}"] for offset in range(width)))


def _match_ngrams(docs: DataFrame, templates: DataFrame, gram_words: int) -> DataFrame:
    """Join each document n-gram to all of its occurrences in the templates.

    A template with fewer than `gram_words` words is a single, shorter n-gram. The join key therefore hashes only as
    many words as the shortest n-gram has, and a filter compares hashes over the template n-gram's full width.
    """
    min_length, max_vocab_size = templates.agg(
        F.min("length"), F.max(F.size("vocabulary"))
    ).first()
    if not min_length or max_vocab_size > MAX_DISTINCT_WORDS:
        raise ValueError(
            f"a template needs between 1 and {MAX_DISTINCT_WORDS} distinct words"
        )
    join_key = _gram_hash(min(min_length, gram_words))
    full_hash = F.coalesce(
        *(F.when(F.col("width") == n, _gram_hash(n)) for n in range(1, gram_words + 1))
    )
    template_ngrams = (
        _explode_ngrams(
            templates, "wording", gram_words, "template", "length", "min_similarity"
        )
        .withColumn("width", F.least("length", F.lit(gram_words)))
        .filter(F.col("position") + F.col("width") <= F.col("length"))
        .withColumns({"key": join_key, "hash": full_hash, "offset": F.col("position")})
        .drop("gram", "position")
    )
    ngrams = _explode_ngrams(
        docs.withColumn("words", _words(F.col("text"))), "words", gram_words, "doc_id"
    )
    votes = (
        ngrams.withColumn("key", join_key)
        .join(F.broadcast(template_ngrams), "key")
        .filter(F.col("hash") == full_hash)
    )
    return votes.withColumn("diagonal", F.col("position") - F.col("offset"))


def _candidate_spans(votes: DataFrame) -> DataFrame:
    """Return the `first_word` and `last_word` of each diagonal band with sufficient template coverage."""
    group_keys = ["doc_id", "template", "length", "min_similarity", "width"]
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        F.collect_list("offset").alias("offsets")
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    max_gap = F.when(F.col("min_similarity") < 1, F.col("length") * DRIFT).otherwise(0)
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    bands = (
        diagonals.withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.min(F.col("diagonal") + F.array_min("offsets")).alias("first_word"),
            F.max(
                F.col("diagonal") + F.array_max("offsets") + F.col("width") - 1
            ).alias("last_word"),
            F.array_distinct(F.flatten(F.collect_list("offsets"))).alias("offsets"),
        )
    )
    covered = F.array_distinct(
        F.flatten(
            F.transform(
                "offsets", lambda pos: F.sequence(pos, pos + F.col("width") - 1)
            )
        )
    )
    # An edit also breaks the n-grams of adjacent words, so vote coverage underestimates the verified similarity.
    has_min_coverage = F.size(covered) * 2 >= F.col("length") * F.col("min_similarity")
    return bands.filter(has_min_coverage).select(
        "doc_id", "template", "first_word", "last_word"
    )


def _similarity(words: Column) -> Column:
    """Return 1 minus the normalized word-level Levenshtein distance between `words` and the template's `wording`."""
    alphabet = F.split(
        F.lit("".join(chr(0x4E00 + i) for i in range(MAX_DISTINCT_WORDS + 1))), ""
    )

    def encode(sequence: Column) -> Column:
        chars = F.transform(
            sequence,
            lambda word: F.get(
                alphabet, F.array_position("vocabulary", word).cast("int")
            ),
        )
        return F.array_join(chars, "")

    return 1 - F.levenshtein(encode(words), encode(F.col("wording"))) / F.greatest(
        F.size(words), "length"
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return verified spans: `doc_id`, zero-based `first_word` and `last_word`, `label`, `is_base` and `similarity`.

    `doc_id` must be a unique key. Only votes are shuffled, and only documents with a candidate are tokenized again.
    """
    template_table = _build_template_table(docs.sparkSession, templates)
    texts = docs.select("doc_id", "text")
    candidates = materialize(
        _candidate_spans(_match_ngrams(texts, template_table, gram_words))
    )
    candidate_list = F.collect_list(F.struct("template", "first_word", "last_word"))
    doc_candidates = candidates.groupBy("doc_id").agg(
        candidate_list.alias("candidates")
    )

    def add_span_words(words: Column) -> Column:
        return F.transform(
            "candidates",
            lambda span: span.withField(
                "words",
                F.slice(
                    words, span.first_word + 1, span.last_word - span.first_word + 1
                ),
            ),
        )

    # Wrapping the words in an array binds them to a lambda variable, so a text is tokenized once, not per candidate.
    excerpts = F.flatten(F.transform(F.array(_words(F.col("text"))), add_span_words))
    return (
        texts.join(broadcast_if_small(doc_candidates, candidates.count()), "doc_id")
        .select("doc_id", F.inline(excerpts))
        .join(F.broadcast(template_table), "template")
        .withColumn("similarity", _similarity(F.col("words")))
        .filter(F.col("similarity") >= F.col("min_similarity"))
        .withColumns(
            {name: F.col(name).cast("long") for name in ("first_word", "last_word")}
        )
        .select("doc_id", "first_word", "last_word", "label", "is_base", "similarity")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return each `doc_id` with its total word count, `n_words`, and its `spans` from `license_spans` in text order.

    Matching ignores ASCII case, punctuation and line breaks. Spans of different templates may overlap. A null or empty
    text has no words and no spans. Null and duplicate ids are handled by `deduplicate_by_id`. Columns other than
    `doc_id` and `text` are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    spans = license_spans(docs, templates, gram_words)
    doc_spans = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*spans.columns[1:]))).alias("spans")
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    word_counts = docs.select("doc_id", n_words.alias("n_words"))
    return word_counts.join(doc_spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
