"""Column validation, renaming and projection. These helpers only inspect the schema and trigger no Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError

# Ordered column names, or a mapping from column name to display name.
Layout = Mapping[str, str] | Sequence[str]


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "input"
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing every missing column."""
    available = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in available]
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def project_layout(
    df: DataFrame, layout: Layout, strict: bool = True, source: str = "input"
) -> DataFrame:
    """Select columns in layout order, renaming them to display names if ``layout`` is a mapping.

    Missing columns raise an error if ``strict`` and are skipped otherwise.
    """
    display_names = layout if isinstance(layout, Mapping) else dict(zip(layout, layout))
    if strict:
        require_columns(df, display_names, source)
    available = set(df.columns)
    selected = [name for name in display_names if name in available]
    return df.select(*map(quoted, selected)).toDF(
        *(display_names[name] for name in selected)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize whitespace in column names, drop unnamed columns and keep the first of any duplicate names."""
    normalized = [" ".join(name.split()) for name in df.columns]
    keep_indices = [
        i for i, name in enumerate(normalized) if name and normalized.index(name) == i
    ]
    names = [normalized[i] for i in keep_indices]
    if names == df.columns:
        return df
    indexed = df.toDF(*(f"c{i}" for i in range(len(normalized))))
    return indexed.select(*(f"c{i}" for i in keep_indices)).toDF(*names)


def resolve_columns(
    df: DataFrame,
    synonyms: Mapping[str, Sequence[str]],
    required: Sequence[str] = (),
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select columns under their canonical names, resolving any synonyms used in the input.

    The canonical name is tried first, then each synonym. Each is matched exactly, then ignoring case and
    surrounding whitespace. A missing column falls back to its default. Without one, it raises an error if
    ``required`` and is omitted otherwise.
    """
    exact_names = set(df.columns)
    normalized_names = {name.strip().lower(): name for name in df.columns}
    resolved = dict(defaults or {})
    for canonical, aliases in synonyms.items():
        matches = (
            name if name in exact_names else normalized_names.get(name.strip().lower())
            for name in (canonical, *aliases)
        )
        if source := next(filter(None, matches), None):
            resolved[canonical] = F.col(quoted(source))
    return require_columns(
        df.select(*(value.alias(name) for name, value in resolved.items())), required
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown so that it is evaluated only once per row.

    When pushing a filter through a projection, Spark inlines the column's whole expression at every
    reference. It cannot do that through a generator, so the value is exploded from a single-element
    array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Columns appear in first-seen order and are null where missing."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to duplicate or ``taken`` names, ignoring case as stored tables do."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
