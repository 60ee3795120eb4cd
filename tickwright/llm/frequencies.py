"""Approximate corpus-wide frequencies of words or shingles, counted in a fixed-size table of hash buckets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.batches import text_slices

BUCKET_BITS = 20
BUCKET_SHIFT = np.uint64(64 - BUCKET_BITS)
STRIPES = 256


def bucket_index(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each hash, taken from its leading bits."""
    return (hashes >> BUCKET_SHIFT).view(np.int64)


def count_hash_buckets(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Count hashes per bucket across all texts. A bucket's count is an upper bound on the count of any hash in it.

    Each task builds a local table. The tables are summed by stripe, and only the total (8 MB) is collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in text_slices(batches):
            np.add.at(counts, bucket_index(hash_fn(batch["text"])), 1)
        yield pa.record_batch(
            {"stripe": np.arange(STRIPES), "counts": list(counts.reshape(STRIPES, -1))}
        )

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "counts": [total]})

    schema = "stripe long, counts array<long>"
    stripes = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("stripe")
        .applyInArrow(merge, schema)
        .toArrow()
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for stripe, values in zip(stripes["stripe"].to_pylist(), stripes["counts"]):
        counts.reshape(STRIPES, -1)[stripe] = values.values
    return counts
