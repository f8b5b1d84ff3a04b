"""Approximate frequent values (heavy hitters), found in one pass that shuffles only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch that tracks m values overcounts by at most 3.5 / m of all rows. Tracking this many values
# per possible result keeps the error below 10% of the threshold.
TRACKED_PER_RESULT = 40
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 64


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return ``(column, count_estimate, total_rows)`` for values in at least ``min_share`` of the rows.

    Nulls are not counted. The sketch never undercounts, so there are no false negatives, but values
    up to 10% below the threshold may be included.
    """
    max_tracked = F.lit(math.ceil(TRACKED_PER_RESULT / min_share))
    k = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        df.filter(F.isnotnull(column))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    top_values = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, k).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = top_values.select(
        F.inline("top").alias(column, "count_estimate"), "total_rows"
    )
    return estimates.filter(F.col("count_estimate") / F.col("total_rows") >= min_share)
