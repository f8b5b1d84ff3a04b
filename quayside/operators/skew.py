"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import get_min_split_rows, get_shuffle_partitions

# Expected number of sampled rows for a key at the split threshold.
SAMPLED_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys. ``tasks`` maps each key's hash to its task count; ``spellings`` holds the keys as strings."""

    tasks: dict[int, int]
    spellings: list[str]

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def include(self, key_cols: Sequence[str]) -> Column:
        """Check whether ``key_cols`` hold a hot key. Only hash matches are cast to string to rule out collisions."""
        return _hash_key(key_cols).isin(*self.tasks) & _format_key(key_cols).isin(
            *self.spellings
        )

    def tasks_for(self, key_cols: Sequence[str]) -> Column:
        """Return the number of tasks to spread each row's key over, or 1 if the key is not hot."""
        map_args = (
            F.lit(number).cast("long")
            for number in chain.from_iterable(self.tasks.items())
        )
        return (
            F.when(
                self.include(key_cols),
                F.element_at(F.create_map(*map_args), _hash_key(key_cols)),
            )
            .otherwise(1)
            .cast("int")
        )


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition; there are thus fewer such keys than partitions.

    Row counts are estimated from a sample of the key columns. Sampling affects only how work is
    distributed, never which rows are processed.
    """
    fraction = min(1.0, SAMPLED_ROWS / get_min_split_rows(df.sparkSession))
    return _collect_hot_keys(
        df.select(*key_cols).sample(fraction, seed=0), key_cols, F.lit(1 / fraction)
    )


def find_hot_keys_from_counts(
    counts: DataFrame, key_cols: Sequence[str], rows: str
) -> HotKeys:
    """Find hot keys like ``find_hot_keys``, using precomputed per-key counts in the ``rows`` column."""
    candidates = counts.filter(F.col(rows) > get_min_split_rows(counts.sparkSession))
    return _collect_hot_keys(
        candidates.select(*key_cols, rows).distinct(), key_cols, F.col(rows)
    )


def _collect_hot_keys(
    df: DataFrame, key_cols: Sequence[str], weight: Column
) -> HotKeys:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_rows = get_min_split_rows(df.sparkSession)
    key_struct = F.struct(
        _hash_key(key_cols).alias("hash"), _format_key(key_cols).alias("spelling")
    )
    counts = (
        df.select(key_struct.alias("key"), weight.alias("weight"))
        .rollup("key")
        .agg(F.sum("weight").alias("rows"))
    )
    top_counts = dict(
        counts.filter(F.col("rows") > min_rows)
        .orderBy(F.desc("rows"))
        .limit(num_partitions + 1)
        .collect()
    )
    rows_per_task = max(min_rows, top_counts.pop(None, 0) / num_partitions)
    tasks_by_key = {
        key: math.ceil(count / rows_per_task)
        for key, count in top_counts.items()
        if count > rows_per_task
    }
    return HotKeys(
        {key.hash: tasks for key, tasks in tasks_by_key.items()},
        [key.spelling for key in tasks_by_key],
    )


def _hash_key(key_cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *key_cols)


def _format_key(key_cols: Sequence[str]) -> Column:
    return F.struct(*key_cols).cast("string")
