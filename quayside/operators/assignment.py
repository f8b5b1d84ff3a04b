"""Order-preserving one-to-one matching of two tables that minimizes the total difference in days.

Rows with the same key and day differ only in their order, so each group is solved on its daily counts, whose
number is bounded by the date range regardless of row count. The result is a daily quota for the larger side.
Both sides are then numbered, selected rows first, and matched on row number. No candidate pairs are generated.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import union_by_name, with_pushdown_barrier
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import (
    RowNumber,
    apply_group_windows,
    apply_stored_group_windows,
)
from quayside.workspace import stage_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_by_day(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Match rows one-to-one within each key and return ``(left_id, right_id)`` pairs.

    Each side needs a ``day`` column and a unique ``id``, and is ordered by day (nulls last), then id. As many
    dated rows as possible are matched, preserving both orders and minimizing the total difference in days.
    Ties go to the earliest rows. Remaining rows are matched in order until one side is exhausted. Rows with a
    null in any key column stay unmatched.
    """
    id_cols = ["left_id", "right_id"]
    sides = (
        side.select(*key_cols, "day", F.col("id").alias(name))
        for side, name in zip((left, right), id_cols)
    )
    combined = filter_not_null(union_by_name(sides), *key_cols).withColumn(
        "is_left", F.isnotnull("left_id")
    )
    rows = stage_table(combined, "pairing-rows")
    with_quotas = stage_table(
        lookup(
            rows,
            _compute_daily_quotas(rows, key_cols),
            [*key_cols, "is_left", "day"],
            salt="rows",
        ),
        "pairing-quotas",
    )

    ranked = apply_stored_group_windows(
        with_quotas.filter(F.isnotnull("quota")),
        [*key_cols, "day"],
        id_cols,
        nth=RowNumber(),
    )
    all_rows = union_by_name([ranked, with_quotas.filter(F.isnull("quota"))])
    is_unselected = F.coalesce(F.col("nth") > F.col("quota"), F.isnull("day"))
    numbered = apply_group_windows(
        all_rows,
        [*key_cols, "is_left"],
        [is_unselected, "day", *id_cols],
        seat=RowNumber(),
    )
    pairs = numbered.groupBy(*key_cols, "seat").agg(
        *(F.max(name).alias(name) for name in id_cols)
    )
    return filter_not_null(pairs, *id_cols).select(id_cols)


def choose_days(
    days: Sequence[int], needed: Sequence[int], offered: Sequence[int]
) -> list[int]:
    """Return how many ``offered`` rows to select per day to match all ``needed`` rows at minimum cost.

    ``days`` must be ascending. The number of pairs spanning two consecutive days is the absolute difference
    between the cumulative rows selected and needed, so the minimum cost is convex in the rows selected. Two
    heaps hold the breakpoints on either side of its minimum, each with its slope change (the slope trick).
    The backward pass breaks ties in favour of earlier days.
    """
    left_heap = [(0, math.inf)]
    right_heap = [(0, math.inf)]
    supply = demand = 0
    prefix_optima = []
    for day, next_day, required, available in zip(
        days, [*days[1:], days[-1]], needed, offered
    ):
        prefix_optima.append(right_heap[0][0] + supply)
        supply = supply + available
        demand = demand + required
        # ``left_heap`` stores breakpoints negated and ``right_heap`` minus the supply, so both pop the one nearest the minimum.
        for source, target, point in (
            (left_heap, right_heap, -demand),
            (right_heap, left_heap, demand - supply),
        ):
            slope = next_day - day
            heapq.heappush(source, (point, slope))
            while slope:
                point, weight = heapq.heappop(source)
                moved_weight = min(slope, weight)
                heapq.heappush(target, (-point - supply, moved_weight))
                if weight > moved_weight:
                    heapq.heappush(source, (point, weight - moved_weight))
                slope -= moved_weight

    quotas = []
    for optimum, available in zip(reversed(prefix_optima), reversed(offered)):
        quotas.append(min(available, max(0, demand - optimum)))
        demand -= quotas[-1]
    return quotas[::-1]


def _compute_daily_quotas(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the larger side's daily ``quota`` for groups with unequal, nonzero counts of dated rows."""
    is_left = F.col("is_left")
    daily_counts = filter_not_null(rows, "day").groupBy(*key_cols, "day")
    daily_counts = daily_counts.agg(
        F.count_if(is_left).alias("lefts"), F.count_if(~is_left).alias("rights")
    )
    left_count = F.sum("lefts")
    right_count = F.sum("rights")
    groups = daily_counts.groupBy(*key_cols).agg(
        F.sort_array(
            F.collect_list(F.struct(F.unix_date("day").alias("day"), "lefts", "rights"))
        ).alias("days"),
        (left_count > right_count).alias("is_left"),
        ((left_count != right_count) & (F.least(left_count, right_count) > 0)).alias(
            "has_choice"
        ),
    )

    def choose_days_batch(
        days: pa.Array, needed: pa.Array, offered: pa.Array
    ) -> pa.Array:
        inputs = (column.to_pylist() for column in (days, needed, offered))
        return pa.array(map(choose_days, *inputs), pa.list_(pa.int64()))

    needed = F.when(is_left, F.col("days.rights")).otherwise(F.col("days.lefts"))
    offered = F.when(is_left, F.col("days.lefts")).otherwise(F.col("days.rights"))
    quotas = F.arrow_udf(choose_days_batch, "array<bigint>")(
        "days.day", needed, offered
    )
    group_quotas = with_pushdown_barrier(
        groups.filter("has_choice"), "quota", quotas
    ).withColumn("day", F.col("days.day"))
    daily_quotas = group_quotas.select(
        *key_cols, "is_left", F.inline(F.arrays_zip("day", "quota"))
    )
    return daily_quotas.withColumn("day", F.date_from_unix_date("day"))
