"""Helpers for normalizing input columns and naming new ones without collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import quoted


def clean_text_column(name: str) -> Column:
    """Normalize a text column for workers, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")))


def long_id_column(name: str) -> Column:
    """Cast an integer id column to a 64-bit long."""
    return F.col(quoted(name)).cast("long")


def unique_column_name(df: DataFrame, base_name: str = "scratch") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
