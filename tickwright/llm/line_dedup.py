"""Remove lines shared by many documents, using a sharded minimal perfect hash table of line hashes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.batches import as_bytes, per_text, text_slices
from tickwright.llm.corpus import with_fields
from tickwright.llm.perfect_hash import ARRAY_TYPES, CountTable
from tickwright.sources.scratch import materialize, materialized

MIN_DOCUMENTS = 10
MIN_SHARDS = 4
SHARD_KEYS = 500_000
# At 12.4 bytes per key, this caps the index broadcast to each task at 50 MB.
MAX_SHIPPED_KEYS = 4_000_000
PROBES_PER_TASK = 1_000_000
CLEANED = "text string, n_lines long, n_dropped long"


class LineHashes(NamedTuple):
    """The row index, line number, and high and low 64 hash bits of each normalized, non-blank line."""

    rows: np.ndarray
    numbers: np.ndarray
    high: np.ndarray
    low: np.ndarray


def _hash_lines(texts: list[bytes], once_per_text: bool = False) -> LineHashes:
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(texts):
        keys = map(bytes.strip, text.lower().split(b"\n"))
        for line_number, key in enumerate(
            dict.fromkeys(keys) if once_per_text else keys
        ):
            if key:
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
    return LineHashes(
        np.array(rows, np.int64), np.array(line_numbers, np.int64), high, low
    )


def _split_hash_keys(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return keys["high"].to_numpy().view(np.uint64), keys["low"].to_numpy().view(
        np.uint64
    )


def _remove_lines(text: bytes, numbers: np.ndarray | list[int]) -> tuple[str, int, int]:
    lines = text.split(b"\n")
    keep_mask = np.ones(len(lines), bool)
    keep_mask[numbers] = False
    return (
        b"\n".join(compress(lines, keep_mask.tolist())).decode(errors="replace"),
        len(lines),
        len(numbers),
    )


@dataclass(frozen=True)
class LineIndex:
    """The document frequency of each line, stored as one serialized `CountTable` per shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int


def build_line_index(
    docs: DataFrame, min_documents: int = 1, shard_keys: int = SHARD_KEYS
) -> LineIndex:
    """Index the document frequency of every distinct line that appears in at least `min_documents` documents.

    Only 16-byte hashes are shuffled, and map-side aggregation keeps very common lines from becoming hot keys.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = _hash_lines(as_bytes(batch["text"]), once_per_text=True)
            yield pa.record_batch({"high": lines.high, "low": lines.low})

    def build_shard(keys: pa.Table) -> pa.Table:
        table = CountTable.build(*_split_hash_keys(keys), keys["count"].to_numpy())
        return pa.Table.from_pylist(
            [{"shard": keys["shard"][0].as_py(), **table.to_bytes()}]
        )

    doc_counts = (
        docs.select("text")
        .mapInArrow(hash_batches, "high long, low long")
        .groupBy("high", "low")
        .count()
    )
    with materialized(doc_counts.filter(F.col("count") >= min_documents)) as keys:
        n_keys = keys.count()
        n_shards = max(MIN_SHARDS, math.ceil(n_keys / shard_keys))
        schema = ", ".join(["shard long", *(f"{name} binary" for name in ARRAY_TYPES)])
        shards = (
            keys.withColumn("shard", F.pmod("high", n_shards))
            .groupBy("shard")
            .applyInArrow(build_shard, schema)
        )
        return LineIndex(materialize(shards), n_shards, n_keys)


def _probe_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Remove common lines by broadcasting all shards to every task, so no documents or lines are shuffled."""
    tables = {
        row["shard"]: CountTable.from_bytes(row) for row in index.shards.collect()
    }
    n_shards = index.n_shards

    def clean_texts(column: pa.Array) -> list[tuple]:
        texts = as_bytes(column)
        lines = _hash_lines(texts)
        shards = lines.high % n_shards
        is_common = np.zeros(len(lines.rows), bool)
        for shard, table in tables.items():
            mask = shards == shard
            is_common[mask] = (
                table.lookup(
                    lines.high[mask].view(np.uint64), lines.low[mask].view(np.uint64)
                )
                >= min_documents
            )
        to_drop = np.split(
            lines.numbers[is_common],
            np.searchsorted(lines.rows[is_common], np.arange(1, len(texts))),
        )
        return list(map(_remove_lines, texts, to_drop))

    return with_fields(docs, per_text(clean_texts, CLEANED, "text"))


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 224))


def _probe_sharded(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Remove common lines by shuffling salted line hashes to shards, replicated in proportion to their probe counts."""
    n_shards = index.n_shards

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = _hash_lines(as_bytes(batch["text"]))
            columns = [
                batch["key"].take(lines.rows),
                lines.numbers,
                lines.high,
                lines.low,
                lines.high % n_shards,
            ]
            yield pa.record_batch(
                columns, names=["key", "number", "high", "low", "shard"]
            )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(shard_probes))
        for serialized in shard.to_pylist():
            counts = CountTable.from_bytes(serialized).lookup(
                *_split_hash_keys(shard_probes)
            )
        return shard_probes.select(["key", "number"]).filter(counts >= min_documents)

    keyed = docs.select("text", _text_key(F.col("text")).alias("key"))
    with materialized(
        keyed.mapInArrow(
            build_probes, "key binary, number long, high long, low long, shard long"
        )
    ) as probes:
        replica_counts = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / PROBES_PER_TASK).alias("copies")
            )
        )
        salted = probes.join(replica_counts, "shard").withColumn(
            "copy", F.pmod(F.xxhash64("key", "number"), "copies")
        )
        replicas = index.shards.join(replica_counts.toDF("shard", "count"), "shard")
        replicas = replicas.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )
        cogrouped = (
            salted.distinct()
            .groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
        )
        matches = cogrouped.applyInArrow(probe_shard, "key binary, number long")
        common_lines = materialize(
            matches.groupBy("key").agg(F.collect_list("number").alias("numbers"))
        )

    def clean_texts(texts: pa.Array, numbers: pa.Array) -> list[tuple]:
        return [
            _remove_lines(text, to_drop or [])
            for text, to_drop in zip(as_bytes(texts), numbers.to_pylist())
        ]

    joined = docs.join(
        common_lines, _text_key(docs["text"]) == common_lines["key"], "left"
    )
    cleaned = with_fields(
        joined, per_text(clean_texts, CLEANED, "text", common_lines["numbers"])
    )
    return cleaned.drop(common_lines["key"], common_lines["numbers"])


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
    max_shipped_keys: int = MAX_SHIPPED_KEYS,
) -> DataFrame:
    """Remove lines found in at least `min_documents` documents from each `text`, and add `n_lines` and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to Z. Blank lines are
    always kept. Document frequencies come from `index` if given, otherwise from `docs`. An index of up to
    `max_shipped_keys` lines is broadcast, and a larger one is probed shard by shard, with the same result.

    Every row is returned and counts as a document, including duplicates. A null text counts as one empty line. Null
    texts and texts with all lines removed are returned as empty strings. Other columns pass through unread, and
    existing columns with the same names as the output columns are overwritten.
    """
    index = index or build_line_index(docs, min_documents)
    probe = _probe_broadcast if index.n_keys <= max_shipped_keys else _probe_sharded
    return probe(docs, index, min_documents)
