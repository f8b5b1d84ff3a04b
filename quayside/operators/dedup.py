"""Deduplication operators that select one row or value per key.

Selection uses aggregations instead of windows: with map-side partial aggregation, a hot key shuffles
only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import any_of
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import (
    GroupSize,
    RowNumber,
    apply_group_windows,
    sort_key,
)


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order.

    Rows with a null in any key column are all kept, so ``order_by`` must uniquely identify them.
    ``totals`` adds per-key aggregates.
    """
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by, totals)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate like ``keep_latest``, but keep the first row per key."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by, totals)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    order_key = sort_key(order_by)
    null_key_group = F.when(any_of(map(F.isnull, key_cols)), order_key)
    columns = [name for name in df.columns if name not in totals]
    return (
        df.groupBy(*key_cols, null_key_group.alias("_own_group"))
        .agg(
            agg_func(
                F.struct(*(name for name in columns if name not in key_cols)), order_key
            ).alias("_row"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select(
            *(name if name in key_cols else f"_row.{name}" for name in columns), *totals
        )
    )


def build_duplicate_report(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate key, adding ``copies``, ``copy_no`` and a ``kept`` flag for the latest."""
    numbered = apply_group_windows(
        filter_not_null(df, *key_cols),
        key_cols,
        order_by,
        copies=GroupSize(),
        copy_no=RowNumber(),
    )
    return numbered.filter(F.col("copies") > 1).withColumn(
        "kept", F.col("copy_no") == F.col("copies")
    )


def propagate_in_group(
    df: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each of ``columns`` with its last non-null value per key.

    Rows with a null in any key column are unchanged. Values come from ``source`` if given;
    otherwise they come from ``df``, which is then read more than once.
    """
    order_key = sort_key(order_by)
    last_values = (
        filter_not_null(df if source is None else source, *key_cols)
        .groupBy(*key_cols)
        .agg(
            *(
                F.max_by(name, F.when(F.isnotnull(name), order_key)).alias(
                    f"_last_{name}"
                )
                for name in columns
            )
        )
    )
    return (
        lookup(df, last_values, key_cols, salt="rows")
        .withColumns({name: F.coalesce(f"_last_{name}", name) for name in columns})
        .select(*df.columns)
    )
