"""Ordered time-series operations that avoid processing an entire series in one task.

A window partitioned by symbol puts a high-volume symbol's entire history in one task. These operators split each series
into time blocks that are processed in parallel. Each block receives the history it needs as a one-row aggregate or a
short overlap. Results do not depend on the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    MICROSECOND,
    MINUTE,
    from_epoch_micros,
    micros,
    micros_between,
    shift_time,
)
from tickwright.functions.numbers import floor_div
from tickwright.session import get_parallelism

BLOCK_ROWS_SETTING = "spark.tickwright.blockRows"
DEFAULT_BLOCK_ROWS = 500_000
MAX_BLOCK_WIDTH = timedelta(hours=4)
MIN_BLOCK_WIDTH = timedelta(milliseconds=100)
MAX_SKEWED_KEYS = 100
_SUMMARY_BITS = 14
_MIN_TIME_SENTINEL = -(2**62)

AggregateFn = Callable[[Column], Column]
FrameSpecs = Mapping[str, tuple[Column, timedelta]]


def get_max_block_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows of one series that a task should process as a single block."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class TimeBlocks:
    """Partitioning scheme that splits each `key`'s series into blocks of `width` microseconds (less for skewed keys).

    If `lanes` is set, rolling sums hash all keys' blocks for a period into that many buckets, one task each at most.
    """

    key: str | None = "symbol"
    width: int = micros(MAX_BLOCK_WIDTH)
    crowded: Mapping[object, int] = field(default_factory=dict)
    row_count: int = field(default=0, compare=False)
    lanes: int | None = None

    @property
    def keys(self) -> list[str]:
        """The key as a column list; it is empty when all rows form one series."""
        return [self.key] if self.key else []

    @property
    def narrowest(self) -> int:
        """The minimum block width across all keys."""
        return min([self.width, *self.crowded.values()])

    def widths(self) -> Column:
        """Return the block width for each row's key."""
        if not self.crowded:
            return F.lit(self.width)
        lookup = F.create_map(
            *[F.lit(item) for pair in self.crowded.items() for item in pair]
        )
        return F.coalesce(F.try_element_at(lookup, F.col(self.key)), F.lit(self.width))

    def number(self, time_col: Column | str) -> Column:
        """Return the block number for a timestamp. A key's blocks are numbered in time order."""
        return floor_div(F.unix_micros(time_col), self.widths())

    def share_out(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition the measured rows by `columns`, targeting at most `get_max_block_rows` rows per task."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            cores * max(ceil(self.row_count / get_max_block_rows(df) / cores), 1),
            *columns,
        )

    def by_period(
        self, df: DataFrame, lookback: timedelta, time_col: str = "event_timestamp"
    ) -> "TimeBlocks":
        """Return a copy with enough hash buckets (`lanes`) for the largest period, so output is clustered by time.

        If any block is narrower than the frames' `lookback`, clustering is not possible and `self` is returned.
        """
        if self.narrowest < micros(lookback):
            return self
        if 0 < self.row_count <= get_max_block_rows(df):
            return replace(self, lanes=1)
        max_period_rows = (
            df.groupBy(self.number(time_col)).count().agg(F.max("count")).first()[0]
        )
        return replace(
            self, lanes=ceil((max_period_rows or 1) / get_max_block_rows(df))
        )

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        time_col: str = "event_timestamp",
        key: str | None = "symbol",
        widest: timedelta = MAX_BLOCK_WIDTH,
    ) -> "TimeBlocks":
        """Count rows per block and reduce the block width of skewed keys until every block fits in a task.

        The row limit is `get_max_block_rows`, or as little as a tenth of that for small tables, to use all cores.
        This reads two columns and usually takes one pass.
        """
        blocks = cls(key, micros(widest))
        max_rows = get_max_block_rows(df)
        while True:
            total_rows, skewed_keys = blocks._census(df, time_col, max_rows // 10)
            limit = min(
                max_rows,
                max(
                    max_rows // 10, total_rows // (2 * get_parallelism(df.sparkSession))
                ),
            )
            new_widths = {
                row.key: int(row.spacing * limit / 2)
                for row in skewed_keys
                if row.size > limit
            }
            blocks = blocks._narrowed(
                {
                    name: max(width, micros(MIN_BLOCK_WIDTH))
                    for name, width in new_widths.items()
                }
            )
            if all(row.size <= max_rows for row in skewed_keys):
                return replace(blocks, row_count=total_rows)

    def _census(
        self, df: DataFrame, time_col: str, threshold: int
    ) -> tuple[int, list[Row]]:
        """Return the row count and the keys with the largest blocks over `threshold`, with their row `spacing`."""
        block_stats = df.groupBy(
            (F.col(self.key) if self.key else F.lit(None)).alias("key"),
            self.number(time_col),
        ).agg(
            F.count("*").alias("rows"),
            (micros_between(F.min(time_col), F.max(time_col)) / F.count("*")).alias(
                "spacing"
            ),
            F.min(self.widths()).alias("width"),
        )
        is_oversized = (F.col("rows") > threshold) & (
            F.col("width") > micros(MIN_BLOCK_WIDTH)
        )
        key_stats = block_stats.rollup("key").agg(
            F.grouping("key").alias("is_total"),
            F.sum("rows").alias("rows"),
            F.max(F.when(is_oversized, F.col("rows"))).alias("size"),
            F.min(F.when(is_oversized, F.col("spacing"))).alias("spacing"),
        )
        top_rows = key_stats.orderBy(F.desc("is_total"), F.desc("size")).take(
            MAX_SKEWED_KEYS + 2
        )
        return (top_rows[0].rows if top_rows else 0), [
            row for row in top_rows[1:] if row.size
        ]

    def _narrowed(self, new_widths: dict) -> "TimeBlocks":
        """Return blocks with updated per-key widths. If there are too many overrides, reduce the default width."""
        widths = {**self.crowded, **new_widths}
        default_width = min(
            [widths.pop(None, self.width), *sorted(widths.values())[MAX_SKEWED_KEYS:]]
        )
        return TimeBlocks(
            self.key,
            default_width,
            {key: width for key, width in widths.items() if width < default_width},
        )


def get_time_bounds(
    df: DataFrame, time_col: str
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the minimum and maximum of a timestamp column, or (None, None) for an empty table."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return from_epoch_micros(min_micros), from_epoch_micros(max_micros)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[AggregateFn, Column]],
    include_self: bool = True,
    two_level: bool = False,
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_by`. `block` must be non-decreasing in that order.

    `aggregates` maps new column names to (`F.sum`, `F.min` or `F.max`, value). Each covers the current row, its peers
    and all preceding rows, or only the preceding rows if `include_self` is false. Blocks are summarised with map-side
    aggregation, then each is seeded with one extra row that aggregates all preceding blocks. Set `two_level` when even
    a key's block summaries are too many for one task, to split them into blocks as well.
    """
    values_df = df.withColumns(
        {"_block": block} | {name: value for name, (_, value) in aggregates.items()}
    )

    def build_window_exprs(window: Window) -> dict[str, Column]:
        return {
            name: agg_fn(F.col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }

    summaries = values_df.groupBy(*keys, "_block").agg(
        *[agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in aggregates.items()]
    )
    if two_level:
        summary_aggs = {
            name: (agg_fn, F.col(name)) for name, (agg_fn, _) in aggregates.items()
        }
        numbered_df = summaries.withColumnRenamed("_block", "_number")
        parent_block = F.shiftright("_number", _SUMMARY_BITS)
        prefix_df = with_running_aggregates(
            numbered_df, keys, parent_block, ["_number"], summary_aggs, False
        ).withColumnRenamed("_number", "_block")
    else:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_df = summaries.withColumns(build_window_exprs(preceding_window))
    seed_df = prefix_df.withColumn("_is_row", F.lit(False))

    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
    if not include_self:
        block_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    combined_df = values_df.withColumn("_is_row", F.lit(True)).unionByName(
        seed_df, allowMissingColumns=True
    )
    return (
        combined_df.withColumns(build_window_exprs(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_running_aggregates_by_time(
    df: DataFrame,
    blocks: TimeBlocks,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[AggregateFn, Column]],
    include_self: bool = True,
) -> DataFrame:
    """Apply `with_running_aggregates` over time blocks. `order_by` lists the timestamp column, then tie-breakers."""
    two_level = blocks.narrowest < micros(MINUTE)
    return with_running_aggregates(
        df,
        blocks.keys,
        blocks.number(order_by[0]),
        order_by,
        aggregates,
        include_self,
        two_level,
    )


def as_of_join(
    left_df: DataFrame,
    left_time: Column,
    right_df: DataFrame,
    blocks: TimeBlocks,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Add to each left row the latest `match` for its key at or before `left_time`, with no lookback limit.

    `right_df` has the join key and a struct `match` whose first field is its timestamp; ties resolve to the greatest
    struct. A left row that precedes all right rows gets its key's row from `fallback`, or null if there is none.
    Fallback values must not be greater than any `match` in `right_df`. Both sides are unioned and sorted together, so
    the cost scales with the sum of their sizes rather than the product.
    """

    def to_lookup_rows(df: DataFrame, valid_from: Column) -> DataFrame:
        return df.select(
            *blocks.keys,
            "match",
            valid_from.alias("_time"),
            F.lit(False).alias("_is_probe"),
        )

    lookup_df = to_lookup_rows(
        right_df, F.col("match")[right_df.schema["match"].dataType.names[0]]
    )
    if fallback is not None:
        lookup_df = lookup_df.union(
            to_lookup_rows(fallback, F.timestamp_micros(F.lit(_MIN_TIME_SENTINEL)))
        )
    probe_df = left_df.withColumns({"_time": left_time, "_is_probe": F.lit(True)})
    combined_df = probe_df.unionByName(lookup_df, allowMissingColumns=True)
    matched_df = with_running_aggregates_by_time(
        combined_df, blocks, ["_time"], {"match": (F.max, F.col("match"))}
    )
    return matched_df.filter("_is_probe").drop("_time", "_is_probe")


def with_rolling_sums(
    df: DataFrame,
    frames: FrameSpecs,
    blocks: TimeBlocks,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Add rolling sums over each row's trailing time range, including both bounds and all rows with the same timestamp.

    `frames` maps new column names to (integer value, frame duration). The cost is linear in the row count,
    whereas Spark's sliding frame would recompute the sum for every row.
    """
    lookback = max(micros(duration) for _, duration in frames.values())
    if blocks.narrowest >= lookback:
        return _rolling_sums_by_overlap(df, frames, blocks, time_col, lookback)
    fits_in_block = blocks.widths() >= lookback
    return _rolling_sums_by_overlap(
        df.filter(fits_in_block), frames, blocks, time_col, lookback
    ).unionByName(
        _rolling_sums_by_expiry(df.filter(~fits_in_block), frames, blocks, time_col)
    )


def with_block_overlap(
    df: DataFrame, time_col: str, width: Column, lookback: int
) -> DataFrame:
    """Assign each row a `_block`, copying it to the next if that starts within `lookback`. `_is_own` marks originals."""
    epoch_micros = F.unix_micros(time_col)
    block_numbers = F.sequence(
        floor_div(epoch_micros, width), floor_div(epoch_micros + lookback, width)
    )
    exploded_df = df.select("*", F.posexplode(block_numbers).alias("_copy", "_block"))
    return exploded_df.withColumn("_is_own", F.col("_copy") == 0).drop("_copy")


def _rolling_sums_by_overlap(
    df: DataFrame, frames: FrameSpecs, blocks: TimeBlocks, time_col: str, lookback: int
) -> DataFrame:
    """Compute rolling sums as the difference of two running sums, for blocks at least as wide as the frames."""
    overlap_df = with_block_overlap(df, time_col, blocks.widths(), lookback)
    partition_cols = ["_block", "_lane"] if blocks.lanes else ["_block"]
    if blocks.lanes:
        bucket = F.pmod(F.xxhash64(*blocks.keys, "_block"), F.lit(blocks.lanes))
        overlap_df = blocks.share_out(
            overlap_df.withColumn("_lane", bucket), *partition_cols
        )
    overlap_df = overlap_df.withColumn("_instant", F.unix_micros(time_col))
    block_window = Window.partitionBy(*blocks.keys, *partition_cols).orderBy("_instant")

    def build_rolling_sum(value: Column, duration: timedelta) -> Column:
        running_sum = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_sum = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, -micros(duration) - 1)
        )
        return running_sum - F.coalesce(expired_sum, F.lit(0))

    sums_df = overlap_df.withColumns(
        {name: build_rolling_sum(*frame) for name, frame in frames.items()}
    )
    return sums_df.filter("_is_own").select(*df.columns, *frames)


def _rolling_sums_by_expiry(
    df: DataFrame, frames: FrameSpecs, blocks: TimeBlocks, time_col: str
) -> DataFrame:
    """Compute rolling sums for narrow blocks: add each value to a running sum and retract it as it leaves the frame."""

    def build_delta(delay: timedelta, amounts: Mapping[str, Column]) -> Column:
        columns = [amount.alias(name) for name, amount in amounts.items()]
        return F.struct(
            shift_time(time_col, delay).alias("_time"),
            F.lit(not delay).alias("_is_own"),
            *columns,
        )

    deltas = [
        build_delta(timedelta(0), {name: value for name, (value, _) in frames.items()})
    ]
    for expiry in sorted({duration for _, duration in frames.values()}):
        retractions = {
            name: -value if duration == expiry else F.lit(0)
            for name, (value, duration) in frames.items()
        }
        deltas.append(build_delta(expiry + MICROSECOND, retractions))
    deltas_df = df.select("*", F.inline(F.array(*deltas)))
    sums_df = with_running_aggregates_by_time(
        deltas_df, blocks, ["_time"], {name: (F.sum, F.col(name)) for name in frames}
    )
    return sums_df.filter("_is_own").select(*df.columns, *frames)


def find_value_changes(
    df: DataFrame, value_col: str, blocks: TimeBlocks, time_col: str = "event_timestamp"
) -> DataFrame:
    """Return rows whose `value_col` differs from the key's previous row, with that row's time as `previous_timestamp`.

    Only the first and last row of each block are compared across a key's blocks.
    """
    current = F.struct(time_col, value_col)
    has_changed = F.col("_previous")[value_col] != F.col(value_col)
    block_window = Window.partitionBy(*blocks.keys, "_block").orderBy(time_col)
    lagged_df = df.withColumn("_block", blocks.number(time_col)).withColumns(
        {
            "_previous": F.lag(current).over(block_window),
            "_is_last": F.lead(time_col).over(block_window).isNull(),
        }
    )
    is_boundary = F.col("_previous").isNull() | F.col("_is_last")
    boundary_window = Window.partitionBy(
        *blocks.keys, F.when(~is_boundary, F.col("_block"))
    ).orderBy(time_col, F.col("_previous").isNotNull())
    filled_df = lagged_df.filter(has_changed | is_boundary).withColumn(
        "_previous", F.coalesce("_previous", F.lag(current).over(boundary_window))
    )
    return filled_df.filter(has_changed).select(
        *df.columns, F.col("_previous")[time_col].alias("previous_timestamp")
    )


def sessionize_spans(
    spans: DataFrame, key: str, start: Column, end: Column, max_gap: timedelta
) -> DataFrame:
    """Add a session id, `chain`, shared by a key's spans that overlap or are at most `max_gap` apart.

    All spans for a key go to one task, so pass aggregates whose count is bounded by the time range, not raw rows.
    """
    key_window = Window.partitionBy(key).orderBy("_start")
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        micros_between(max_previous_end, "_start") <= micros(max_gap), 0
    ).otherwise(1)
    flagged_df = spans.withColumn("_start", start).withColumn("_opens", is_new_session)
    return flagged_df.withColumn("chain", F.sum("_opens").over(key_window)).drop(
        "_start", "_opens"
    )
