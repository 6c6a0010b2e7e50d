"""Window functions over groups that may be too large for one task.

A regular window sorts each group in a single task. This module splits a group into contiguous
slices of its sort order, such as file splits. Each slice is processed independently, and a second
window over one summary row per slice supplies the values carried across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.operators.skew import HotKeys, get_shuffle_partitions

_SLICE = "group_slice"
_SAMPLES_PER_SLICE = 20


class SlicedWindowFunction(NamedTuple):
    """A window function evaluated over slices in three steps.

    Attributes:
        summary: Aggregates one slice.
        carry: Computes the value carried into each slice from the group's summaries.
        finish: Combines the carried value with the slice's own rows.
    """

    summary: Column
    carry: Callable[[Column], Column]
    finish: Callable[[Column], Column]


class OrderedGroups:
    """A sliced window partitioned by `keys` and sorted ascending by `order_by`.

    Keys must be non-null, and `slice_by` must be non-decreasing in the sort order. A group is not
    split if `slice_by` is null on all of its rows.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str], slice_by: Column):
        self._slice_by = slice_by
        self._slice_keys = [*keys, _SLICE]
        self._position = F.struct(*order_by)
        self._rows = Window.partitionBy(*self._slice_keys).orderBy(*order_by)
        self._slices = Window.partitionBy(*keys).orderBy(_SLICE)

    @classmethod
    def slicing_hot(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        range_key: Column,
    ) -> OrderedGroups:
        """Slice only the groups with hot keys in `df`; the rest cost the same as a regular window.

        `range_key` must be an integer that is non-decreasing in the sort order. Its quantiles set
        the slice boundaries, so slices stay balanced even if a whole group arrives in one burst.
        """
        hot_keys = HotKeys.measure(df, keys)
        if not hot_keys.ways:
            return cls(keys, order_by, F.lit(None).cast("int"))
        sample_size = _SAMPLES_PER_SLICE * get_shuffle_partitions(df.sparkSession)
        values = df.filter(hot_keys.is_listed()).select(range_key)
        sample = sorted(
            x
            for (x,) in values.sample(
                min(sample_size / hot_keys.rows, 1.0), 0
            ).collect()
        )
        bounds = sorted(set(sample[::_SAMPLES_PER_SLICE]))
        return cls(
            keys,
            order_by,
            F.when(hot_keys.is_listed(), _bisect_right(range_key, bounds)),
        )

    def annotate(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        sliced = df.withColumn(_SLICE, self._slice_by)
        slices = sliced.filter(F.col(_SLICE).isNotNull()).groupBy(*self._slice_keys)
        summaries = slices.agg(
            *(function.summary.alias(name) for name, function in functions.items())
        )
        aliases = {name: f"carried_{name}" for name in functions}
        carry_df = summaries.select(
            *self._slice_keys,
            *(
                functions[name].carry(F.col(name)).alias(alias)
                for name, alias in aliases.items()
            ),
        )
        return sliced.join(carry_df, self._slice_keys, "left").select(
            *df.columns,
            *(
                functions[name].finish(F.col(alias)).alias(name)
                for name, alias in aliases.items()
            ),
        )

    def previous(self, value: Column) -> SlicedWindowFunction:
        """Return the previous row's value (lag), or null on a group's first row."""
        return self._neighbour(value, F.max_by, F.lag)

    def following(self, value: Column) -> SlicedWindowFunction:
        """Return the next row's value (lead), or null on a group's last row."""
        return self._neighbour(value, F.min_by, F.lead)

    def running_sum(self, value: Column) -> SlicedWindowFunction:
        """Return the cumulative sum through the current row. `value` must be non-null."""
        return self._running(
            value, F.sum, lambda total, carry: total + F.coalesce(carry, F.lit(0))
        )

    def running_max(self, value: Column) -> SlicedWindowFunction:
        """Return the cumulative maximum through the current row, ignoring nulls."""
        return self._running(value, F.max, F.greatest)

    def next_greater(self, sort_key: Column) -> SlicedWindowFunction:
        """Return the smallest value of the integer `sort_key` greater than the current row's."""
        descending = Window.partitionBy(*self._slice_keys).orderBy(sort_key.desc())
        greater_rows = descending.rangeBetween(Window.unboundedPreceding, -1)
        return SlicedWindowFunction(
            summary=F.min(sort_key),
            carry=lambda summary: F.lead(summary).over(self._slices),
            finish=lambda carry: F.coalesce(F.min(sort_key).over(greater_rows), carry),
        )

    def _neighbour(
        self, value: Column, boundary_agg: Callable, shift: Callable
    ) -> SlicedWindowFunction:
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        return SlicedWindowFunction(
            summary=boundary_agg(wrapped, self._position),
            carry=lambda summary: shift(summary).over(self._slices),
            finish=lambda carry: F.coalesce(shift(wrapped).over(self._rows), carry)[
                "value"
            ],
        )

    def _running(
        self, value: Column, aggregate: Callable, combine: Callable
    ) -> SlicedWindowFunction:
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._rows.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return SlicedWindowFunction(
            summary=aggregate(value),
            carry=lambda summary: aggregate(summary).over(preceding_slices),
            finish=lambda carry: combine(aggregate(value).over(running_window), carry),
        )


def _bisect_right(value: Column, bounds: list[int]) -> Column:
    """Count the ascending `bounds` that are less than or equal to `value`, using binary search."""
    bounds_array = F.expr(f"array({', '.join(f'{bound}L' for bound in bounds)})").cast(
        "array<bigint>"
    )
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
