"""Skew-tolerant window functions: running sums, row numbers, forward fill, lag and lead.

A window function processes each group in a single task, and one material can account for a third of
all rows. :func:`scan` therefore splits large groups into slices of consecutive rows, evaluates the
window per slice, and combines the result with a carry-over from the group's other slices. The result
is exact; the sample used to choose the slice boundaries only affects how balanced the slices are.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millplan.functions.quantities import or_zero
from millplan.operators.joins import null_safe_join
from millplan.session import parallelism, task_rows
from millplan.storage.scratch import materialize

MAX_SLICES = 16_384
# Slices are hash-partitioned, so several small slices per task balance better than one large slice.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
# Sentinel slice number for groups that are not split.
UNSLICED = -1

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be evaluated slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within one slice, given the window over its rows."""
    handover: Callable[[Column], Column]
    """Computes the per-slice aggregate used by other slices, given the rows' sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over, given the per-slice aggregates and the window over the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merges ``within`` and ``carried`` into the final value. ``carried`` is null if there is no carry-over."""

    def alone(self, window: WindowSpec) -> Column:
        """Evaluate the function over an unsliced group."""
        return self.combine(self.within(window), F.lit(None))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum up to and including the current row. Tied rows are accumulated one at a time; nulls count as 0."""
    value = or_zero(value)
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        handover=lambda row_key: F.sum(value),
        carried=lambda slice_sum, slices_window: F.sum(slice_sum).over(
            _cumulative_frame(slices_window)
        )
        - slice_sum,
        combine=lambda partial_sum, carry: partial_sum + or_zero(carry),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a bigint."""
    return running_sum(F.lit(1))


def latest(value: Column) -> SlicedWindowFunction:
    """Forward-fill the last non-null value up to and including the current row. Over a union, this is an as-of join."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        handover=lambda row_key: F.max_by(value, F.when(value.isNotNull(), row_key)),
        carried=lambda last_value, slices_window: F.last(
            last_value, ignorenulls=True
        ).over(slices_window.rowsBetween(Window.unboundedPreceding, -1)),
        combine=F.coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _offset_function(value, F.lead, F.min_by)


def _offset_function(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish an adjacent null value from no adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        handover=lambda row_key: boundary_agg(wrapped, row_key),
        carried=lambda boundary_value, slices_window: offset_fn(boundary_value).over(
            slices_window
        ),
        combine=lambda partial_result, carry: F.coalesce(partial_result, carry)[
            "value"
        ],
    )


def sort_key(*order: Column | str) -> Column:
    """Build a struct that sorts ascending by the given columns, nulls last."""
    fields = []
    for index, column in enumerate(order):
        fields += [
            F.lit(f"missing_{index}"),
            F.isnull(column),
            F.lit(f"value_{index}"),
            column,
        ]
    return F.named_struct(*fields)


def has_hot_key(
    df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
) -> bool:
    """Return whether any key's ``size_expr`` exceeds both the target rows per task and ``total / parallelism``."""
    key_sizes = df.groupBy(*keys).agg(F.expr(size_expr).alias("size"))
    max_size, total_size = key_sizes.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    return max_size > max(
        task_rows(df.sparkSession), total_size / parallelism(df.sparkSession)
    )


@dataclass(frozen=True)
class Slicing:
    """Partition keys and sort order of a window, with the boundaries at which large groups are split."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_no: Column | None = None
    """Increases with the sort order in split groups and is ``UNSLICED`` elsewhere. None if no group is split."""
    is_cut: Column | None = None
    """Whether the row's group is split. Cheaper to evaluate than ``slice_no``."""
    slice_count: int = 1

    @classmethod
    def fit(
        cls,
        materialized_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
    ) -> "Slicing":
        """Compute slice boundaries for groups with more than ``1 / parallelism`` of a materialized DataFrame's rows.

        At most ``2 * MAX_SLICES`` boundaries are chosen from a bounded sample. They are valid for any
        DataFrame with these columns. Rows with equal sort keys always fall in the same slice.
        """
        spark = materialized_df.sparkSession
        row_count = materialized_df.count()
        if row_count <= task_rows(spark):
            return cls(keys, order)

        slice_count = min(
            SLICES_PER_TASK
            * min(parallelism(spark), row_count // task_rows(spark) + 1),
            MAX_SLICES,
        )
        samples_per_slice = min(SAMPLES_PER_SLICE, math.ceil(row_count / slice_count))
        sample_size = samples_per_slice * slice_count
        group_hash = F.xxhash64(F.lit(0), *keys)
        row_key = sort_key(*keys, *order)
        sample_df = (
            materialized_df.sample(min(sample_size / row_count, 1.0), seed=0)
            .select(group_hash.alias("group"), row_key.alias("position"))
            .limit(2 * sample_size)
        )
        group_window = Window.partitionBy("group")
        is_hot_group = F.count("*").over(group_window) > sample_size / parallelism(
            spark
        )
        is_slice_end = (
            F.row_number().over(group_window.orderBy("position")) % samples_per_slice
            == 0
        )
        boundaries_df = (
            sample_df.withColumn("cut_here", is_hot_group & is_slice_end)
            .filter("cut_here")
            .agg(
                F.collect_set("group"),
                F.to_json(F.collect_list("position"), _LOSSLESS_JSON_OPTIONS),
                F.count("*"),
            )
        )
        sliced_groups, boundaries_json, boundary_count = boundaries_df.first()
        if not sliced_groups:
            return cls(keys, order)

        boundaries = F.from_json(
            F.lit(boundaries_json),
            ArrayType(sample_df.schema["position"].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )
        slice_index = _count_below(F.sort_array(boundaries), boundary_count, row_key)
        is_sliced = group_hash.isin(sliced_groups)
        return cls(
            keys,
            order,
            F.when(is_sliced, slice_index).otherwise(UNSLICED),
            is_sliced,
            boundary_count + 1,
        )

    def scan(
        self, df: DataFrame, window_fns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Add a column per window function. If any group is split, ``df`` is read twice and must be deterministic.

        Without keys, the result is ordered across and within partitions, so it needs no further sort.
        """
        if self.slice_no is None:
            window = self._window(self.keys)
            return df.withColumns(
                {name: fn.alone(window) for name, fn in window_fns.items()}
            )

        sliced_df = df.withColumn("_slice", self.slice_no)
        slice_keys = [*self.keys, "_slice"]
        slices_window = Window.partitionBy(*self.keys).orderBy("_slice")
        row_key = sort_key(*self.order)
        # One row per slice of each split group, so at most two rows per boundary.
        carry_df = (
            sliced_df.filter(self.is_cut)
            .groupBy(*slice_keys)
            .agg(*(fn.handover(row_key).alias(name) for name, fn in window_fns.items()))
            .withColumns(
                {
                    f"_carried_{name}": fn.carried(F.col(name), slices_window)
                    for name, fn in window_fns.items()
                }
            )
            .drop(*window_fns)
        )
        window = self._window(slice_keys)
        if not self.keys:
            sliced_df = sliced_df.repartitionById(self.slice_count, "_slice")
        partial_df = sliced_df.withColumns(
            {name: fn.within(window) for name, fn in window_fns.items()}
        )
        result_columns = [
            fn.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, fn in window_fns.items()
        ]
        return null_safe_join(
            partial_df, F.broadcast(carry_df), slice_keys, "left"
        ).select(*df.columns, *result_columns)

    def _window(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, self.order))


def _count_below(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) < target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(value), binary_search)[0]


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    window_fns: Mapping[str, SlicedWindowFunction],
    maybe_hot: bool = True,
) -> DataFrame:
    """Add a column per window function, partitioned by ``keys`` and sorted by ``order`` ascending, nulls last.

    Without keys, all rows form one group. The input is materialized and sampled to detect large groups.
    Set ``maybe_hot`` to false to skip this when :func:`has_hot_key` found no hot key in the source table.
    """
    if not maybe_hot:
        return Slicing(keys, order).scan(df, window_fns)
    # The materialized row ID is a tie-breaker that lets a slice boundary fall between duplicate rows.
    materialized_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    return (
        Slicing.fit(materialized_df, keys, [*order, "_row"])
        .scan(materialized_df, window_fns)
        .drop("_row")
    )


def with_row_number(
    df: DataFrame,
    column_name: str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    maybe_hot: bool = True,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the whole DataFrame if there are no keys."""
    return scan(df, keys, order, {column_name: row_number()}, maybe_hot)
