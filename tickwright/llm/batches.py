"""Arrow helpers that process text in slices bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
# Per-row overhead, so that slices of empty strings are also bounded.
ROW_BYTES = 32


def balanced_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return row ranges containing about `SLICE_BYTES` of text each."""
    return balanced_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, SLICE_BYTES
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices based on the byte size of the `text` column."""
    for batch in batches:
        for row_range in text_ranges(batch["text"]):
            yield batch[row_range]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Return each text as a string, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def per_text(
    func: Callable[..., list[tuple]], schema: str, *columns: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF and return a struct column with the given `schema`.

    `func` receives a slice of each column and returns one tuple per row. The first column must be the text, whose byte
    size determines the slice boundaries. Columns not passed in stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_range in text_ranges(arrays[0]):
                yield pa.array(
                    func(*(array[row_range] for array in arrays)), arrow_type
                )

    return F.arrow_udf(apply_in_slices, return_type)(F.struct(*columns))
