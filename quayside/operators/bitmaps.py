"""Exact distinct counts using bitmaps that can be stored and merged later.

Distinct counts are not additive: a shipment may have declarations in two months. Values are therefore
dictionary-encoded as integer ids, and each group sets one bit per id. Any union of groups can then be
counted from the bitmaps without rereading the source rows.

A group has one ``bitmap`` per non-empty ``id_range`` bucket of 32,768 ids, so a large group never has to
fit in a single value or task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.filters import filter_not_null
from quayside.operators.ordering import RowNumber, apply_global_windows


def build_dictionary(
    df: DataFrame, value_col: str, cluster_by: Sequence[str]
) -> DataFrame:
    """Assign each distinct non-null value a consecutive ``<value_col>_id``, starting at 1.

    Values that first occur with the same ``cluster_by`` values get adjacent ids, so groups on those
    columns span few buckets.
    """
    first_seen = (
        filter_not_null(df, value_col)
        .groupBy(value_col)
        .agg(F.min(F.struct(*cluster_by)).alias("first"))
    )
    return apply_global_windows(
        first_seen, ["first", value_col], **{f"{value_col}_id": RowNumber()}
    ).drop("first")


def to_bitmaps(
    df: DataFrame, by: Sequence[str], ids: str, **totals: Column
) -> DataFrame:
    """Aggregate each group's ``ids`` into bitmaps. ``totals`` adds sums, which include rows with a null id."""
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(ids))
    return df.groupBy(*by, F.bitmap_bucket_number(ids).alias("id_range")).agg(
        bitmap.alias("bitmap"), *_alias_totals(totals)
    )


def merge_bitmaps(bitmaps: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Merge bitmaps to roll up to coarser groups or to combine the same groups from several tables."""
    return bitmaps.groupBy(*by, "id_range").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"), *_alias_totals(totals)
    )


def count_bitmaps(
    bitmaps: DataFrame, by: Sequence[str], name: str, **totals: Column
) -> DataFrame:
    """Return the number of distinct ids in each group as the column ``name``."""
    merged = merge_bitmaps(bitmaps, by, **totals)
    return merged.groupBy(*by).agg(
        F.sum(F.bitmap_count("bitmap")).alias(name), *_alias_totals(totals)
    )


def count_exclusive_ids(by: Sequence[str], order_col: str, offset: int) -> Column:
    """Count a bitmap's ids that are absent from its group's next ``offset`` positions (previous, if negative).

    Bitmaps must already be merged by group and ``order_col``. Each window partition covers one id range, so it
    has at most one row per position.
    """
    window = Window.partitionBy(*by, "id_range").orderBy(order_col)

    def count_in_frame(*bounds: int) -> Column:
        return F.bitmap_count(
            F.bitmap_or_agg("bitmap").over(
                window.rangeBetween(min(bounds), max(bounds))
            )
        )

    return (
        count_in_frame(0, offset) - count_in_frame(1 if offset > 0 else -1, offset)
        if offset
        else F.bitmap_count("bitmap")
    )


def _alias_totals(totals: dict[str, Column]) -> list[Column]:
    return [total.alias(name) for name, total in totals.items()]
