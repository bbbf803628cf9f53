"""Running aggregates and row numbers that do not require a group to fit in one task.

A standard window sends a whole group, or the whole table, to a single task. These operators
partition the rows into key ranges of similar size and run the window within each range. When
a group spans a range boundary, carry rows supply its partial aggregates from the other ranges.

The operators scan their input more than once. Pass a stored table or the result of
:func:`callyield.storage.scratch.materialize`.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.hashing import hash_isin, hash_fields

MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 2_000_000
MAX_RANGE_VALUES = 8_000_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 20

_RANGE = "_range"
_SIDE = "_side"
_EARLIER, _OWN, _LATER = -1, 0, 1


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of a sort key. ``number`` is a row's zero-based range index.

    ``cuts`` holds the inclusive lower bound of every range except the first.
    """

    cuts: Sequence[tuple]
    number: Column

    @property
    def count(self) -> int:
        return len(self.cuts) + 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate through the current row. ``combine`` must also merge its partial results."""

    combine: Callable[[Column | str], Column]
    value: Column | str

    frame_end = Window.currentRow


class PrecedingAggregate(RunningAggregate):
    """An aggregate over all preceding rows; null for the first row."""

    frame_end = -1


class GroupAggregate(RunningAggregate):
    """An aggregate over the whole group."""

    frame_end = Window.unboundedFollowing


def rows_per_task(rows: DataFrame) -> int:
    """Return the target row count per sort or aggregation task; lower for wider tables."""
    return min(MAX_RANGE_ROWS, MAX_RANGE_VALUES // len(rows.columns))


def key_ranges(
    rows: DataFrame, order_by: Sequence[Column | str], count: int | None = None
) -> KeyRanges:
    """Split the ascending key ``order_by`` into ``count`` ranges, by default based on input size.

    Boundaries come from a bounded sample and are embedded in the plan as literals. A row's range
    therefore depends only on its key, even across task retries, and equal keys share a range.
    ``repartitionByRange`` neither guarantees deterministic boundaries nor exposes them.
    """
    total_rows = rows.count()
    if count is None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        target_count = max(2 * parallelism, total_rows // rows_per_task(rows))
        count = min(target_count, total_rows // MIN_RANGE_ROWS, MAX_RANGES)
    if count < 2 or total_rows == 0:
        return KeyRanges([], F.lit(0))

    key = F.struct(*(_to_column(col).alias(f"k{i}") for i, col in enumerate(order_by)))
    fraction = min(1.0, SAMPLES_PER_RANGE * count / total_rows)
    sample = rows.select(key.alias("key")).sample(fraction=fraction, seed=0)
    bounds_df = sample.selectExpr("sort_array(collect_list(key)) AS keys").selectExpr(
        f"array_compact(transform(sequence(1L, {count - 1}),"
        f" cut -> get(keys, int(cut * size(keys) div {count})))) AS cuts"
    )
    bounds_json = bounds_df.select(
        F.to_json("cuts", {"ignoreNullFields": "false"})
    ).collect()[0][0]
    bounds = F.from_json(F.lit(bounds_json), bounds_df.schema["cuts"].dataType)

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(bounds, next_index) <= key, next_index
        ).otherwise(index)

    strides = [1 << power for power in reversed(range((count - 1).bit_length()))]
    binary_search = F.aggregate(F.lit(strides), F.lit(0), advance)
    return KeyRanges(
        [tuple(bound.values()) for bound in json.loads(bounds_json)], binary_search
    )


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in ascending ``order_by``, which must be unique in each group.

    The rows are shuffled once. Each range gets only a few carry rows, regardless of the number
    of groups. A table too small to split uses a standard window.
    """
    group_hash = [hash_fields(partition_by)] if partition_by else []
    ranges = key_ranges(rows, [*group_hash, *order_by])
    values = {name: _to_column(agg.value) for name, agg in columns.items()}
    ranged = rows.withColumns({_RANGE: ranges.number, _SIDE: F.lit(_OWN), **values})

    if ranges.cuts:
        boundary_groups = ranged
        if partition_by:
            boundary_groups = ranged.filter(
                hash_isin(partition_by, {bound[0] for bound in ranges.cuts})
            )
        carry_rows = _build_carry_rows(boundary_groups, partition_by, columns)
        ranged = ranged.unionByName(carry_rows, allowMissingColumns=True)
        ranged = ranged.repartitionById(ranges.count, _RANGE)

    range_window = Window.partitionBy(_RANGE, *partition_by).orderBy(_SIDE, *order_by)
    window_exprs = {
        name: agg.combine(name).over(
            range_window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
        )
        for name, agg in columns.items()
    }
    return (
        ranged.withColumns(window_exprs)
        .filter(F.col(_SIDE) == _OWN)
        .drop(_RANGE, _SIDE)
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows without gaps in ascending order of the unique key ``order_by``."""
    numbered = with_running_aggregates(
        rows, order_by, **{name: RunningAggregate(F.sum, F.lit(1))}
    )
    return (
        numbered if start == 1 else numbered.withColumn(name, F.col(name) + (start - 1))
    )


def _build_carry_rows(
    ranged: DataFrame, group: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build rows aggregating the earlier and, if needed, later ranges for each group and range."""
    partials = ranged.groupBy(*group, _RANGE).agg(
        *(agg.combine(name).alias(name) for name, agg in columns.items())
    )

    def aggregate_side(side: int, order: Column) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(order)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return partials.select(
            *group,
            _RANGE,
            F.when(F.row_number().over(window) > 1, side).alias(_SIDE),
            *(
                agg.combine(name).over(preceding_frame).alias(name)
                for name, agg in columns.items()
            ),
        ).filter(F.isnotnull(_SIDE))

    carry_rows = aggregate_side(_EARLIER, F.asc(_RANGE))
    if any(isinstance(agg, GroupAggregate) for agg in columns.values()):
        return carry_rows.union(aggregate_side(_LATER, F.desc(_RANGE)))
    return carry_rows


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
