"""Exact quantiles computed from value counts, so no task has to hold all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordering import GroupSum, RunningSum, apply_group_windows


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's named quantiles and ``group_size``, its number n of non-null values.

    Uses the nearest-rank method: quantile q is the value at rank ceil(q * n), without interpolation.
    """
    cumulative_count = F.col("reached")
    group_size = F.col("group_size")
    grouped = _cumulative_counts(df, by, value).groupBy(*by, "group_size")
    return grouped.agg(
        *(
            F.min(
                F.when(
                    cumulative_count * q.denominator >= group_size * q.numerator,
                    F.col(value),
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )


def exact_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the ``median`` of each group with a non-null value, averaging the middle two for even counts."""
    doubled_rank = F.col("reached") * 2
    size = F.col("group_size")
    low, high = (
        F.min(F.when(condition, F.col(value)))
        for condition in (doubled_rank >= size, doubled_rank > size)
    )
    return (
        _cumulative_counts(df, by, value)
        .groupBy(*by)
        .agg((low / 2 + high / 2).alias("median"))
    )


def _cumulative_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    counts = (
        df.groupBy(*by, value)
        .agg(F.count(value).alias("_rows"))
        .filter(F.col("_rows") > 0)
    )
    return apply_group_windows(
        counts, by, [value], reached=RunningSum("_rows"), group_size=GroupSum("_rows")
    )
