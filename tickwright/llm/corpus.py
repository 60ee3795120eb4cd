"""Corpus table schemas and helpers shared by the operators. Uses only the DataFrame API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.joins import broadcast_if_small
from tickwright.sources.inputs import input_path, read_parquet

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` from a data directory."""
    return read_parquet(spark, input_path(data_dir, name), TABLES[name])


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow, materialized `lookup_df`, which is counted and broadcast if small to avoid shuffling `df`."""
    return df.join(broadcast_if_small(lookup_df, lookup_df.count()), on, how)


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`."""
    return size_aware_join(docs_df, ids_df.select("doc_id"), "doc_id", "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids_df`."""
    return size_aware_join(docs_df, ids_df.select("doc_id"), "doc_id", "left_anti")


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, for operators whose output references documents by ID.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept, with the other columns
    as tiebreakers. If the IDs are already unique, the only cost is one scan of the ID column.
    """
    non_null_df = docs_df.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = non_null_df.groupBy("doc_id").count().filter(F.col("count") > 1)
    if not duplicate_ids_df.count():
        return non_null_df
    row = F.struct("*")
    sort_key = F.struct("text", F.to_json(row))
    deduped_df = filter_by_ids(non_null_df, duplicate_ids_df).select(
        "doc_id", row.alias("row"), sort_key.alias("rank")
    )
    deduped_df = deduped_df.groupBy("doc_id").agg(F.max_by("row", "rank").alias("row"))
    return exclude_ids(non_null_df, duplicate_ids_df).unionByName(
        deduped_df.select("row.*")
    )
