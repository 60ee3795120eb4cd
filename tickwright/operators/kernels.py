"""NumPy kernels over bounded groups of rows, for recurrences and matrix products that Spark has no built-ins for."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Columns = Mapping[str, Sequence]


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Columns],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply `kernel` to each group as an Arrow table and prepend the grouping keys to the columns it returns.

    If `beside` is given, it is cogrouped on the same keys and its rows are passed as the kernel's second argument.
    """
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    output_schema = StructType(key_fields + StructType.fromDDL(schema).fields)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(group: pa.Table, *other_groups: pa.Table) -> pa.Table:
        if not group.num_rows:
            return arrow_schema.empty_table()
        columns = kernel(group, *other_groups)
        num_rows = len(next(iter(columns.values())))
        return pa.table(
            {key: pa.repeat(group[key][0], num_rows) for key in keys} | dict(columns),
            schema=arrow_schema,
        )

    if beside is None:
        return df.groupBy(*keys).applyInArrow(
            lambda group: apply_kernel(group), output_schema
        )
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
    right_df = beside.select(*[F.col(name).alias(name) for name in beside.columns])
    cogrouped = df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: apply_kernel(left, right), output_schema
    )


def compute_ema(values: np.ndarray, alpha: float, seed: float) -> np.ndarray:
    """Return the exponential moving average after each value, starting from `seed` with smoothing factor `alpha`."""
    return (
        pd.Series(np.append(seed, values))
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


class BlockScan(ABC):
    """Base class for stateful computations over a symbol's full history, run as a block-parallel prefix scan.

    First each block is reduced to one summary row describing how it transforms any input state. Then a symbol's
    summaries are folded in order to get each block's initial state. Finally, each block is evaluated from that state.
    """

    order: Sequence[str]
    summary_schema: str
    state_schema: str
    result_schema: str

    @abstractmethod
    def summarize(self, block: pa.Table) -> dict:
        """Return a single row describing the block's state transition."""

    @abstractmethod
    def advance(self, state: dict | None, summary: dict) -> dict | None:
        """Return the state after applying a block's summary to `state`. None means there is no history yet."""

    @abstractmethod
    def finish(self, block: pa.Table, state: dict | None) -> Columns:
        """Compute the block's output rows from its initial state."""

    def run(self, df: DataFrame) -> DataFrame:
        """Run the scan on `df`, which must have a `symbol` column and a `block` number that increases with time."""
        sort_keys = [(name, "ascending") for name in self.order]

        def summarize_block(block: pa.Table) -> Columns:
            return {"summary": [self.summarize(block.sort_by(sort_keys))]}

        def fold_summaries(summaries: pa.Table) -> Columns:
            ordered = summaries.sort_by("block")
            states = accumulate(
                [None, *ordered["summary"].to_pylist()[:-1]], self.advance
            )
            return {"block": ordered["block"], "state": list(states)}

        def finish_block(block: pa.Table, initial_state: pa.Table) -> Columns:
            return self.finish(
                block.sort_by(sort_keys), initial_state["state"][0].as_py()
            )

        keys = ["symbol", "block"]
        summaries = apply_by_group(
            df, keys, summarize_block, f"summary struct<{self.summary_schema}>"
        )
        initial_states = apply_by_group(
            summaries,
            ["symbol"],
            fold_summaries,
            f"block bigint, state struct<{self.state_schema}>",
        )
        return apply_by_group(
            df, keys, finish_block, self.result_schema, beside=initial_states
        ).drop("block")
