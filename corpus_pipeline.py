"""Build a training mix from raw documents in five stages, each of which consumes the full output of the previous one.

Each stage takes a session, the documents and the data directory, and handles null texts, duplicate rows, extra columns
and empty tables. From the third stage on, `doc_id` is unique, as enforced by `tickwright.llm.corpus.deduplicate_by_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.corpus import read_table
from tickwright.llm.decontamination import drop_contaminated
from tickwright.llm.jaccard_join import drop_near_duplicates
from tickwright.llm.language_id import identify_languages, train_language_model
from tickwright.llm.line_dedup import drop_common_lines
from tickwright.llm.mixing import round_robin_weights, mix_documents
from tickwright.sources.scratch import materialize


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects."""
    predictions = identify_languages(_pack_documents(docs), train_language_model(docs))
    return predictions.filter(~F.col("rejected")).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result."""
    cleaned = drop_common_lines(_pack_documents(docs))
    # The generator blocks predicate pushdown, so each text is cleaned once instead of being recomputed for the filter.
    cleaned = cleaned.select("row", F.inline(F.array(F.struct("text", "n_dropped"))))
    cleaned = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return _with_char_count(
        cleaned.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents into shards with round-robin source weights of 1, 2 and 3, returning one row per occurrence."""
    return _with_char_count(mix_documents(docs, round_robin_weights(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
