"""Helpers for rewriting range joins as equi-joins using dyadic intervals.

Positions are bucketed into cells of size 1, 2, 4, ... Each range decomposes into a few disjoint cells, and each
position belongs to one cell per size. A range and a position share exactly one cell if the range contains the
position and none otherwise, so the cell ID can serve as the join key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _levels(max_length: int) -> Column:
    return F.sequence(F.lit(0), F.lit(max(max_length, 1).bit_length() - 1))


def _index_at_level(position: Column, level: Column) -> Column:
    return F.call_function("shiftright", position, level)


def _cell_id(index: Column, level: Column) -> Column:
    return F.call_function("shiftleft", index * 2 + 1, level)


def cells_containing(position: Column, max_length: int) -> Column:
    """Return the IDs of the cells containing `position`, one per cell size used by ranges up to `max_length`."""
    return F.transform(
        _levels(max_length),
        lambda level: _cell_id(_index_at_level(position, level), level),
    )


def cells_covering(start: Column, stop: Column, max_length: int) -> Column:
    """Return the IDs of the cells that exactly cover the range `[start, stop)`, at most two per cell size."""

    def cells_at_level(level: Column) -> Column:
        low = _index_at_level(start - 1, level) + 1
        high = _index_at_level(stop, level)
        return F.array(
            F.when((low < high) & (low % 2 != 0), _cell_id(low, level)),
            F.when((low < high) & (high % 2 != 0), _cell_id(high - 1, level)),
        )

    return F.array_compact(F.flatten(F.transform(_levels(max_length), cells_at_level)))
