"""Skew-resistant window functions: row numbers, running totals, lag and lead.

A standard window processes each group in one task, which fails when a client or a month holds a third
of the data. ``apply_group_windows`` range-partitions such groups into slices of roughly equal size,
evaluates the window within each slice, and combines the result with values carried from the other slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.money import or_zero
from quayside.functions.text import ColumnOrName, as_column
from quayside.operators.skew import find_hot_keys
from quayside.session import get_shuffle_partitions
from quayside.workspace import materialize

# Slices are hash-partitioned across tasks, so several slices per task balance the load better.
SLICES_PER_TASK = 4


class WindowFunction(ABC):
    """A window function split into three phases so that it can be computed per slice."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def summary(self, order_key: Column) -> Column:
        """Return the partial aggregate of one slice, for use by the group's other slices."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the group's slice summaries."""

    @abstractmethod
    def result(self, rows: WindowSpec, carry_in: Column) -> Column:
        """Compute the final value for a row. ``carry_in`` is null if no other slice contributes."""


class RunningSum(WindowFunction):
    """The cumulative sum of ``value`` through the current row, treating nulls as 0."""

    def summary(self, order_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, rows, carry_in):
        local_sum = F.sum(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return or_zero(carry_in) + or_zero(local_sum)


class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupSum(WindowFunction):
    """The sum of ``value`` over the whole group."""

    def summary(self, order_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_with_unbounded_frame(slice_window))

    def result(self, rows, carry_in):
        return F.coalesce(carry_in, F.sum(self.value).over(_with_unbounded_frame(rows)))


class GroupSize(GroupSum):
    """The number of rows in the group."""

    def __init__(self):
        super().__init__(F.lit(1))


class Lag(WindowFunction):
    """The previous row's ``value``, or null for the first row of a group."""

    def summary(self, order_key):
        return F.max_by(self.value, order_key)

    def carry(self, summary, slice_window):
        return F.lag(summary).over(slice_window)

    def result(self, rows, carry_in):
        return F.when(
            F.lag(F.lit(True)).over(rows), F.lag(self.value).over(rows)
        ).otherwise(carry_in)


class Lead(WindowFunction):
    """The next row's ``value``, or null for the last row of a group."""

    def summary(self, order_key):
        return F.min_by(self.value, order_key)

    def carry(self, summary, slice_window):
        return F.lead(summary).over(slice_window)

    def result(self, rows, carry_in):
        return F.when(
            F.lead(F.lit(True)).over(rows), F.lead(self.value).over(rows)
        ).otherwise(carry_in)


def sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key from ``order_by`` that sorts ascending with nulls last."""
    fields = []
    for i, value in enumerate(map(as_column, order_by)):
        fields += [F.lit(f"null_{i}"), F.isnull(value), F.lit(f"value_{i}"), value]
    return F.named_struct(*fields)


def apply_group_windows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add a column per window function, partitioned on ``by`` and ordered ascending with nulls last.

    If ``by`` is empty, all rows form one group. ``df`` is materialized because it is read more than once.
    """
    return apply_stored_group_windows(materialize(df), by, order_by, **window_funcs)


def apply_stored_group_windows(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Like ``apply_group_windows``, but skip materialization. Use for input that is cheap to reread."""
    sort_cols = [F.asc_nulls_last(value) for value in order_by]
    window = Window.partitionBy(*by).orderBy(*sort_cols)
    unsliced_results = {
        name: func.result(window, F.lit(None)) for name, func in window_funcs.items()
    }
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return rows.withColumns(unsliced_results)

    is_hot = hot_keys.include(by)
    num_slices = sum(hot_keys.tasks.values()) * SLICES_PER_TASK
    sliced = _range_partition(rows.filter(is_hot), num_slices, *by, *sort_cols)
    return (
        rows.filter(~is_hot)
        .withColumns(unsliced_results)
        .unionByName(_apply_sliced_windows(sliced, by, order_by, window_funcs))
    )


def apply_global_windows(
    df: DataFrame, order_by: Sequence[ColumnOrName], **window_funcs: WindowFunction
) -> DataFrame:
    """Like ``apply_group_windows``, but treat all rows as one group, always sliced across all shuffle partitions."""
    num_slices = get_shuffle_partitions(df.sparkSession)
    sliced = _range_partition(
        materialize(df), num_slices, *map(F.asc_nulls_last, order_by)
    )
    return _apply_sliced_windows(sliced, [], order_by, window_funcs)


def top_k(
    df: DataFrame, by: Sequence[str], measure: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure`` per group, ranked in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so group size does not matter.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(measure), tie_breaker)
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= k
    )


def sort_report(
    df: DataFrame, order_by: Sequence[ColumnOrName], nulls_first: bool = False
) -> DataFrame:
    """Sort globally in ascending order. End ``order_by`` with an id so that hot keys can span partitions."""
    return df.orderBy(
        *map(F.asc_nulls_first if nulls_first else F.asc_nulls_last, order_by)
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _range_partition(
    df: DataFrame, num_slices: int, *sort_cols: ColumnOrName
) -> DataFrame:
    return materialize(
        df.repartitionByRange(num_slices, *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _apply_sliced_windows(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    keyed = sliced.withColumn("_piece", F.struct(*by, "_slice"))
    slice_window = Window.partitionBy(*(f"_piece.{name}" for name in by)).orderBy(
        "_piece._slice"
    )
    # Safe to broadcast: there is at most one row per slice plus one per hot group. Both counts are
    # bounded by the number of shuffle partitions, regardless of table size.
    carry_values = F.broadcast(
        keyed.groupBy("_piece")
        .agg(
            *(
                func.summary(sort_key(order_by)).alias(f"_{name}")
                for name, func in window_funcs.items()
            )
        )
        .withColumns(
            {
                f"_{name}": func.carry(F.col(f"_{name}"), slice_window)
                for name, func in window_funcs.items()
            }
        )
    )
    window = Window.partitionBy("_slice", *by).orderBy(*map(F.asc_nulls_last, order_by))
    results = {
        name: func.result(window, F.col(f"_{name}"))
        for name, func in window_funcs.items()
    }
    return (
        keyed.join(carry_values, "_piece")
        .withColumns(results)
        .drop("_slice", *carry_values.columns)
    )
