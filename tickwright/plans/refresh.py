"""Incremental mart refresh: recompute only the rows that new ticks can affect."""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    HOUR,
    as_utc,
    at,
    from_epoch_micros,
    hour_start,
    floor_slot_number,
)
from tickwright.functions.numbers import WORD_BITS, bitmap_bit_mask, bitmap_word_index
from tickwright.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from tickwright.operators.rolling import (
    AVERAGE_COLUMNS,
    SPIKE_COLUMNS,
    moving_averages,
    volume_spikes,
)
from tickwright.operators.ticks import (
    compute_covering_ranges,
    filter_by_ranges,
    stage_ticks,
)
from tickwright.operators.timeline import TimeBlocks, get_max_block_rows
from tickwright.plans.marts import (
    BY_EVENT_HOUR,
    LOADED_THROUGH,
    LOADS_APPLIED,
    ROWS_APPLIED,
    Marts,
    mart_blocks,
)
from tickwright.sources.raw import EVENT_MONTH_PARTITION
from tickwright.sources.scratch import cached
from tickwright.sources.table import Table, partition_of

# Returns the raw ticks for at least the given months, or for all months if passed None, like `Table.read`.
HistoryReader = Callable[[Collection[str] | None], DataFrame]

# Window frames span at most one hour, so a tick affects rows in its own hour and the next. Recomputing those rows
# also requires the previous hour.
_REVISED_HOUR_OFFSETS = (0, 1)
_REQUIRED_HOUR_OFFSETS = (-1, 0, 1)
# Each refresh can add a file to an hourly partition. Above this average file count, rewritten partitions are compacted.
MAX_FILES_PER_HOUR = 8


def _compute_affected_hours(ticks: DataFrame) -> DataFrame:
    """Encode each symbol's `revised` and `needed` hours as bitmaps, small enough to broadcast even for a large load."""
    by_hour = ticks.groupBy(
        "symbol", floor_slot_number("event_timestamp", HOUR).alias("hour")
    )
    hourly_stats = by_hour.agg(
        F.count("*").alias("ticks"), F.max("ingested_at").alias("loaded")
    )
    exploded = hourly_stats.withColumn(
        "step", F.explode(F.lit(list(_REQUIRED_HOUR_OFFSETS)))
    )
    hour = F.col("hour") + F.col("step")
    return exploded.groupBy("symbol", bitmap_word_index(hour).alias("word")).agg(
        F.bit_or(
            F.when(
                F.col("step").isin(*_REVISED_HOUR_OFFSETS), bitmap_bit_mask(hour)
            ).otherwise(0)
        ).alias("revised"),
        F.bit_or(bitmap_bit_mask(hour)).alias("needed"),
        F.sum(F.when(F.col("step") == 0, F.col("ticks")).otherwise(0)).alias("ticks"),
        F.unix_micros(F.max("loaded")).alias("loaded"),
    )


class RefreshScope:
    """The hours per symbol whose mart rows new ticks can affect, and the `partitions` that contain them."""

    def __init__(self, bitmaps: DataFrame):
        self._bitmaps = bitmaps
        agg_funcs = {
            "revised": F.bit_or,
            "needed": F.bit_or,
            "ticks": F.sum,
            "loaded": F.max,
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        word_rows = (
            bitmaps.groupBy("word")
            .agg(*agg_exprs, F.count("*").alias("rows"))
            .collect()
        )

        def decode_hours(mask_col: str) -> set[int]:
            non_null_rows = (row for row in word_rows if row.word is not None)
            return {
                row.word * WORD_BITS + bit
                for row in non_null_rows
                for bit in range(WORD_BITS)
                if row[mask_col] >> bit & 1
            }

        self._count = sum(row.rows for row in word_rows)
        self._needed_hours = decode_hours("needed")
        self.tick_count = sum(row.ticks for row in word_rows)
        self.last_load = max({row.loaded for row in word_rows} - {None}, default=None)
        self.partitions = {
            BY_EVENT_HOUR.label(hour_start(hour)) for hour in decode_hours("revised")
        }

    @property
    def moves_rows(self) -> bool:
        """Whether filtering rows by this scope requires a shuffle."""
        return self._count > MAX_BROADCAST_KEYS

    def _join(self, df: DataFrame, mask_col: str, how: str) -> DataFrame:
        keys = self._bitmaps.select("symbol", "word", mask_col).toDF(
            "_symbol", "_word", "_mask"
        )
        hour = floor_slot_number("event_timestamp", HOUR)
        is_bit_set = F.col("_mask").bitwiseAND(bitmap_bit_mask(hour)) != 0
        join_condition = (
            (F.col("symbol") == F.col("_symbol"))
            & (bitmap_word_index(hour) == F.col("_word"))
            & is_bit_set
        )
        return df.join(broadcast_if_small(keys, self._count), join_condition, how)

    def needed(self, read_history: HistoryReader) -> DataFrame:
        """Return the staged ticks required to recompute the affected rows."""
        raw_ticks = read_history(
            {
                EVENT_MONTH_PARTITION.label(hour_start(hour))
                for hour in self._needed_hours
            }
        )
        return self._join(
            stage_ticks(
                filter_by_ranges(raw_ticks, compute_covering_ranges(self._needed_hours))
            ),
            "needed",
            "left_semi",
        )

    def revised(self, df: DataFrame) -> DataFrame:
        """Return the rows inside the refresh scope."""
        return self._join(df, "revised", "left_semi")

    def unrevised(self, df: DataFrame) -> DataFrame:
        """Return the rows outside the refresh scope."""
        return self._join(df, "revised", "left_anti")


def apply_ticks(
    read_history: HistoryReader,
    new_ticks: DataFrame,
    marts: Marts,
    as_of: datetime | None = None,
    namespace: str | None = None,
    extra_progress: dict | None = None,
) -> RefreshScope:
    """Idempotently apply `new_ticks` to the marts. The ticks must already be available through `read_history`.

    Only the affected hours of each symbol are recomputed, and only those hourly partitions are rewritten. Gainers
    and losers are ranked from a small candidate set, so the cost does not grow with the length of the history.
    """
    ticks = stage_ticks(new_ticks)
    with ExitStack() as stack:
        scope = RefreshScope(
            stack.enter_context(cached(_compute_affected_hours(ticks)))
        )
        loaded_through = max(
            {scope.last_load, marts.reached(LOADED_THROUGH)} - {None}, default=None
        )
        if loaded_through is None:
            return scope
        required_ticks, ranked_at = scope.needed(read_history), as_utc(
            as_of or from_epoch_micros(loaded_through)
        )
        # A few late ticks can be spread across the entire history, so cache the result to scan it only once.
        if 0 < scope.tick_count <= get_max_block_rows(ticks):
            required_ticks = stack.enter_context(cached(required_ticks))
        blocks = mart_blocks(required_ticks) if scope.partitions else None

        def refresh_table(
            table: Table,
            model: Callable[[DataFrame, TimeBlocks], DataFrame],
            progress: dict,
        ) -> None:
            if not scope.partitions:
                table.commit(progress=progress)
                return
            existing = table.read(scope.partitions)
            recomputed = scope.revised(model(required_ticks, blocks))
            merged = recomputed.withColumn(
                table.split.name, table.split.column()
            ).unionByName(scope.unrevised(existing))
            needs_compaction = len(existing.inputFiles()) > MAX_FILES_PER_HOUR * len(
                scope.partitions
            )
            table.replace(
                merged,
                scope.partitions,
                progress,
                needs_compaction or scope.moves_rows or not blocks.lanes,
            )

        def refresh_movers(progress: dict) -> None:
            candidates = marts.candidates_at(ranked_at)
            ticks_to_rank = (
                stage_ticks(read_history(None))
                if candidates is None
                else candidates.union(ticks.select(*candidates.columns))
            )
            marts.replace_movers(ticks_to_rank, ranked_at, progress)

        updaters = {
            "moving_average": partial(
                refresh_table, marts.moving_average, moving_averages
            ),
            "volume_spikes": partial(refresh_table, marts.volume_spikes, volume_spikes),
            "top_gainers_losers": refresh_movers,
        }
        marts.update(
            updaters,
            {LOADED_THROUGH: loaded_through} | (extra_progress or {}),
            namespace,
        )
    return scope


def _find_unapplied_ticks(raw: DataFrame, marts: Marts) -> tuple[DataFrame, int]:
    """Return the ticks missing from the marts and the total tick count, for sources without numbered appends.

    These are usually the ticks loaded after the high-water mark, which a row count verifies. If any arrived with an
    equal or earlier load time, the counts differ and an anti join on `id` finds the missing ticks instead.
    """
    high_water_mark = marts.loaded_through()
    is_newer = (
        F.col("ingested_at") > at(high_water_mark) if high_water_mark else F.lit(True)
    )
    total_count, newer_count = raw.agg(F.count("*"), F.count_if(is_newer)).first()
    if total_count - newer_count in (0, marts.reached(ROWS_APPLIED)):
        return raw.filter(is_newer), total_count
    marts.forget_candidates()
    return raw.join(marts.per_tick().select("id"), "id", "left_anti"), total_count


def apply_new_loads(
    raw: DataFrame | Table,
    marts: Marts,
    as_of: datetime | None = None,
    namespace: str | None = None,
) -> RefreshScope:
    """Apply the ticks stored since the last build or refresh, regardless of their load times."""
    load_count, read_history = (
        (raw.loads(), raw.read)
        if isinstance(raw, Table)
        else (None, lambda months: raw)
    )
    if (
        load_count is not None
        and (loads_applied := marts.reached(LOADS_APPLIED)) is not None
    ):
        new_ticks = raw.loaded(loads_applied, load_count)
        total_count = None
    else:
        new_ticks, total_count = _find_unapplied_ticks(read_history(None), marts)
    return apply_ticks(
        read_history,
        new_ticks,
        marts,
        as_of,
        namespace,
        {ROWS_APPLIED: total_count, LOADS_APPLIED: load_count},
    )


def refresh_marts(
    raw: DataFrame | Table,
    marts: Marts,
    as_of: datetime | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run `apply_new_loads` and return the mart rows that were `inserted` or `revised`."""
    previous_folders = {table: table.folders() for table in marts.tables().values()}
    scope = apply_new_loads(raw, marts, as_of, namespace)

    def read_previous_snapshot(table: Table) -> DataFrame:
        return table.read_folders(
            [
                name
                for name in previous_folders[table]
                if partition_of(name) in scope.partitions
            ]
        )

    value_cols = [*AVERAGE_COLUMNS, *SPIKE_COLUMNS]
    before = marts.per_tick(lambda table: scope.revised(read_previous_snapshot(table)))
    after = marts.per_tick(lambda table: scope.revised(table.read(scope.partitions)))
    joined = after.join(
        before.select("id", F.struct(*value_cols).alias("earlier")), "id", "left"
    )
    change_type = F.when(F.col("earlier").isNull(), "inserted").otherwise("revised")
    changed = joined.filter(~F.struct(*value_cols).eqNullSafe(F.col("earlier")))
    return changed.select(
        "id", "symbol", "event_timestamp", change_type.alias("change_type"), *value_cols
    )
