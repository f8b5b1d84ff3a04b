"""A skew-resistant equi-join with optional salting of hot keys.

No broadcast hint is applied, since Spark automatically broadcasts a side that is small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quayside.functions.text import ColumnOrName, all_of, as_column
from quayside.operators.columns import quoted
from quayside.operators.filters import filter_not_null
from quayside.operators.skew import HotKeys, find_hot_keys

# Number of leading atomic columns hashed into the salt. A table's id is expected to be among them.
SALTED_COLUMNS = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, ColumnOrName] | Sequence[str],
    how: str = "left",
    salt: Literal["rows", "table"] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``rows``. Null keys never match.

    ``on`` lists the join keys of ``table``, or maps each to a column or expression on ``rows``.

    ``salt`` names the side that may be skewed. Its hot-key rows are spread across several tasks, and
    the other side's matching rows are replicated to each. Unless hot keys are passed as ``hot``,
    detecting them takes an extra scan of that side's keys, so salting works best on stored tables.
    ``salt="table"`` supports only left and inner joins.

    Any other skew is left to adaptive query execution (AQE), which splits skewed partitions if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning. A table
    just aggregated by the join key breaks the first condition, and a later grouping by that key breaks
    the second. Also joining on a hash of the key restores both, and gives the sort a cheap leading
    column to compare.
    """
    if salt == "table" and how not in ("left", "inner"):
        raise ValueError(f"the table cannot be salted in a {how} join")
    key_exprs = on if isinstance(on, Mapping) else {name: name for name in on}
    types = {field.name: field.dataType for field in table.schema}
    left_keys, right_keys = (
        [f"_{side}_{name}" for name in on] for side in ("wanted", "offered")
    )
    left = rows.withColumns(
        {
            key: as_column(key_exprs[name]).cast(types[name])
            for key, name in zip(left_keys, on)
        }
    )
    right = table.withColumnsRenamed(dict(zip(on, right_keys)))

    if salt and hot is None:
        hot = (
            find_hot_keys(left, left_keys)
            if salt == "rows"
            else find_hot_keys(filter_not_null(right, *right_keys), right_keys)
        )
    if salt == "rows" and hot:
        joined = _join(
            *_salt_hot_rows(left, left_keys, hot),
            *_replicate_hot_rows(right, right_keys, hot),
            how,
        )
    elif salt == "table" and hot:
        joined = _join(
            *_replicate_hot_rows(left, left_keys, hot),
            *_salt_hot_rows(right, right_keys, hot),
            how,
        )
        # A hot key always has matches, so its unmatched replicas are artifacts of salting and must be dropped.
        joined = joined.filter(F.isnotnull(right_keys[0]) | ~hot.include(left_keys))
    else:
        joined = _join(left, left_keys, right, right_keys, how)
    return joined.drop(
        *left_keys,
        *right_keys,
        _salt_column_name(left_keys),
        _salt_column_name(right_keys),
    )


def _join(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    how: str,
) -> DataFrame:
    keys_match = all_of(
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    )
    return left.join(
        right, (F.xxhash64(*left_keys) == F.xxhash64(*right_keys)) & keys_match, how
    )


def _salt_hot_rows(
    df: DataFrame, key_cols: list[str], hot: HotKeys
) -> tuple[DataFrame, list[str]]:
    """Salt hot-key rows by hashing their leading columns and partition id, which are stable across task retries."""
    leading_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ][:SALTED_COLUMNS]
    row_hash = F.hash(F.spark_partition_id(), *leading_cols)
    salt = F.when(
        hot.include(key_cols), F.pmod(row_hash, hot.tasks_for(key_cols))
    ).otherwise(0)
    return df.withColumn(_salt_column_name(key_cols), salt), [
        *key_cols,
        _salt_column_name(key_cols),
    ]


def _replicate_hot_rows(
    df: DataFrame, key_cols: list[str], hot: HotKeys
) -> tuple[DataFrame, list[str]]:
    """Replicate each hot-key row once per salt value of its key."""
    salts = F.sequence(F.lit(0), hot.tasks_for(key_cols) - 1)
    return df.withColumn(_salt_column_name(key_cols), F.explode(salts)), [
        *key_cols,
        _salt_column_name(key_cols),
    ]


def _salt_column_name(key_cols: list[str]) -> str:
    return f"{key_cols[0]}_salt"
