"""Window functions for groups that are too large for one task.

A standard window sends each group to a single task, and an unpartitioned window sends the whole
table to one. This module splits large groups into slices of consecutive rows. The window runs
within each slice, and values that cross slice boundaries come from a one-row summary per slice.

Sampling only determines the slice boundaries. Results are exact for any boundaries, and because
the boundaries are literals in the query plan, task retries are deterministic.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from castlake.functions.sql_text import identifier
from castlake.session import shuffle_partitions

MIN_SLICE_ROWS = 5_000
# Limits the sample size, the boundary literals in the plan and the broadcast summaries.
MAX_SLICES = 20_000
# Maximum number of markers to inline as literals in the query plan.
MAX_LISTED_MARKS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20

_GROUP, _SLICE = "_group", "_slice"


class WindowFunction(NamedTuple):
    """A window function decomposed into steps that can run on slices.

    Attributes:
        value: The input expression, evaluated for each row.
        within: Applies the function to the input column within one slice.
        summary: Aggregates a slice's non-null values, given their sort key, to a single value.
        carry: Computes from the summaries the value each slice carries over from other slices.
        merge: Combines a row's result within its slice with the slice's carry-over value.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowFunction:
    """Sum the non-nullable ``value`` up to and including the current row."""
    return WindowFunction(
        value,
        within=lambda column, window: F.sum(column).over(_cumulative_window(window, 0)),
        summary=lambda column, _: F.sum(column),
        carry=lambda column, window: F.sum(column).over(_cumulative_window(window, -1)),
        merge=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column) -> WindowFunction:
    """Count the rows where ``condition`` is true, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def row_number() -> WindowFunction:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_count(F.lit(True))


def previous(value: Column) -> WindowFunction:
    """Get the non-nullable ``value`` from the previous row, or null for a group's first row."""

    def lag(column: str, window: WindowSpec) -> Column:
        return F.lag(column).over(window)

    return WindowFunction(value, within=lag, summary=F.max_by, carry=lag)


def following(value: Column) -> WindowFunction:
    """Get the non-nullable ``value`` from the next row, or null for a group's last row."""

    def lead(column: str, window: WindowSpec) -> Column:
        return F.lead(column).over(window)

    return WindowFunction(value, within=lead, summary=F.min_by, carry=lead)


def fill_forward(value: Column) -> WindowFunction:
    """Get the last non-null ``value`` up to and including the current row."""
    return WindowFunction(
        value,
        within=lambda column, window: F.last(column, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=F.max_by,
        carry=lambda column, window: F.last(column, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


class SlicedWindow:
    """``Window.partitionBy(*keys).orderBy(*order_by)`` with a bounded share of the rows per task.

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Slice
    boundaries are sampled from ``df`` and can be reused for any DataFrame with a similar
    distribution of keys and sort values. Pass ``row_count``, if known, to avoid an extra scan.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = f"xxhash64({', '.join(map(identifier, keys))})" if keys else "0"
        self._position = (
            f"struct({self._group} AS {_GROUP}, {', '.join(map(identifier, order_by))})"
        )
        self._positions = df.selectExpr(f"{self._position} AS position")
        self._cuts = _sample_slice_boundaries(
            self._positions, df.count() if row_count is None else row_count
        )

    def apply(
        self,
        df: DataFrame,
        narrow_df: DataFrame | None = None,
        /,
        **functions: WindowFunction,
    ) -> DataFrame:
        """Add a column for each window function, shuffling the rows once for all of them.

        Slice summaries need a second scan. Pass ``narrow_df`` to run it on a cheaper projection
        of the same rows.
        """
        sliced = self._sliced(df, functions)
        slice_keys = [_GROUP, _SLICE, *self._keys]
        # Sorting is fastest when the leading sort key is a high-cardinality number.
        slice_window = Window.partitionBy(
            F.xxhash64(_GROUP, _SLICE), *slice_keys
        ).orderBy(*self._order)
        results = sliced.withColumns(
            {name: func.within(name, slice_window) for name, func in functions.items()}
        )
        if self._cuts:
            carry = F.col("_carried")
            summary_input = (
                sliced if narrow_df is None else self._sliced(narrow_df, functions)
            )
            carry_df = self._carries(summary_input, functions).select(
                F.struct("*").alias("_carried")
            )
            join_condition = [F.col(key).eqNullSafe(carry[key]) for key in slice_keys]
            results = results.join(
                F.broadcast(carry_df), join_condition, "left"
            ).withColumns(
                {
                    name: func.merge(F.col(name), carry[name])
                    for name, func in functions.items()
                }
            )
        return results.drop(_GROUP, _SLICE, "_carried")

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice ID as ``name``. IDs increase with the sort order within a group."""
        if not self._cuts:
            return df.withColumn(name, F.lit(0))
        position_type = self._positions.schema[0].dataType
        boundaries = F.sort_array(
            F.from_json(F.lit(json.dumps(self._cuts)), ArrayType(position_type))
        )
        slice_id = _count_at_or_before(
            boundaries, len(self._cuts), F.expr(self._position)
        )
        return df.withColumn(name, F.when(self._is_cut(), slice_id).otherwise(0))

    def _sliced(self, df: DataFrame, functions: dict[str, WindowFunction]) -> DataFrame:
        values = {name: func.value for name, func in functions.items()}
        return self.with_slice(
            df.withColumns({**values, _GROUP: F.expr(self._group)}), _SLICE
        )

    def _is_cut(self) -> Column:
        groups = sorted({boundary[_GROUP] for boundary in self._cuts})
        return F.expr(f"{self._group} IN ({', '.join(map(str, groups))})")

    def _carries(
        self, sliced: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return one carry-over row per slice of each split group, at most two per boundary."""
        sort_key = F.struct(*self._order)
        summaries = [
            func.summary(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name, func in functions.items()
        ]
        group_window = Window.partitionBy(_GROUP, *self._keys).orderBy(_SLICE)
        return (
            sliced.filter(self._is_cut())
            .groupBy(_SLICE, *self._keys)
            .agg(F.max(_GROUP).alias(_GROUP), *summaries)
            .withColumns(
                {
                    name: func.carry(name, group_window)
                    for name, func in functions.items()
                }
            )
        )


def with_last_marker(
    df: DataFrame,
    order_by: str,
    name: str,
    marker: Column,
    marked_df: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill ``marker``, a small integer, into column ``name`` across the whole table.

    ``order_by`` must be a unique integer column. Small marker sets are inlined and looked up during
    the scan to avoid a shuffle; larger ones use a :class:`SlicedWindow`. If given, ``marked_df`` is
    used to collect the markers and must contain every row that has one.
    """
    markers = (
        (df if marked_df is None else marked_df)
        .select(order_by, marker.alias(name))
        .dropna()
    )
    collected = (
        markers.limit(MAX_LISTED_MARKS + 1).toArrow().sort_by(order_by).to_pydict()
    )
    if (marker_count := len(collected[order_by])) > MAX_LISTED_MARKS:
        return SlicedWindow(df, [], [order_by]).apply(
            df, **{name: fill_forward(marker)}
        )
    positions = F.from_json(F.lit(json.dumps(collected[order_by])), "array<bigint>")
    values = F.from_json(
        F.lit(json.dumps(collected[name])), ArrayType(markers.schema[name].dataType)
    )
    return df.withColumn(
        name,
        F.get(
            values, _count_at_or_before(positions, marker_count, F.col(order_by)) - 1
        ),
    )


def split_into_ranges(df: DataFrame, order_by: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_ranges`` similar-sized ranges of non-null ``order_by``."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        {int(q) for q in df.approxQuantile(order_by, probabilities, 0.03 / num_ranges)}
    )
    ranges, remaining = [], df
    for boundary in boundaries:
        ranges.append(remaining.filter(f"{identifier(order_by)} <= {boundary}"))
        remaining = df.filter(f"{identifier(order_by)} > {boundary}")
    return [*ranges, remaining]


def _count_at_or_before(sorted_array: Column, length: int, position: Column) -> Column:
    """Count the elements of an ascending array that are less than or equal to ``position``.

    Uses binary search. Unrolling it into columns would take the optimizer exponential time.
    """
    steps = F.lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(sorted_array, index + step) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Pass the position as a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(position), binary_search)[0]


def _sample_slice_boundaries(positions: DataFrame, row_count: int) -> list[dict]:
    """Sample evenly spaced boundaries within the groups that are larger than one slice."""
    target_slices = shuffle_partitions(positions.sparkSession) * _SLICES_PER_PARTITION
    num_slices = max(2, min(target_slices, MAX_SLICES, row_count // MIN_SLICE_ROWS))
    if row_count < num_slices:
        return []
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    stride = math.ceil(row_count * fraction / num_slices)
    sorted_positions = F.sort_array(F.collect_list("position"))
    candidates = F.filter(sorted_positions, lambda _, index: index % stride == 0)
    boundaries = json.loads(
        positions.sample(fraction, seed=0).agg(F.to_json(candidates)).first()[0]
    )
    boundaries_per_group = Counter(boundary[_GROUP] for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_group[boundary[_GROUP]] > 1
    ]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
