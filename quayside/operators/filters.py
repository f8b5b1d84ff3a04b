"""Row filters that restrict reports by client, date and column value."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (
    ColumnOrName,
    all_of,
    as_column,
    contains_any,
    normalize_text,
    starts_with_any,
)


@dataclass(frozen=True)
class ClientScope:
    """A client group: exact ``names``, plus clients whose name contains one of ``patterns``.

    ``unit_prefixes`` restricts the pattern matches by business unit. Case and surrounding whitespace
    are ignored. A scope with neither names nor patterns covers all clients.
    """

    names: Sequence[str] = ()
    patterns: Sequence[str] = ()
    unit_prefixes: Sequence[str] = ()

    def covers(
        self, client: ColumnOrName = "client", unit: ColumnOrName = "business_unit"
    ) -> Column:
        """Return a predicate that matches rows in this scope."""
        client_name = normalize_text(client)
        matches_pattern = (
            contains_any(client_name, *self.patterns)
            if self.names or self.patterns
            else F.lit(True)
        )
        if self.unit_prefixes:
            matches_pattern &= starts_with_any(
                normalize_text(unit), *self.unit_prefixes
            )
        return (
            client_name.isin(*(name.strip().upper() for name in self.names))
            | matches_pattern
            if self.names
            else matches_pattern
        )


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"date range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of_periods(cls, *periods: str) -> DateRange:
        """Build a range from the first day of the earliest ``yyyy-MM`` period to the last day of the latest."""
        months = [date.fromisoformat(f"{period}-01") for period in periods]
        latest = max(months)
        return cls(
            min(months),
            latest.replace(day=calendar.monthrange(latest.year, latest.month)[1]),
        )

    @property
    def periods(self) -> list[str]:
        """The ``yyyy-MM`` periods that overlap the range, in ascending order."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            f"{month // 12:04d}-{month % 12 + 1:02d}"
            for month in range(first_month, last_month + 1)
        ]

    def covers(self, date_col: ColumnOrName) -> Column:
        """Return a predicate that matches dates in this range."""
        return as_column(date_col).between(self.start, self.end)


def validate_periods(periods: Iterable[str]) -> list[str]:
    """Validate, deduplicate and sort periods. They become directory names, so each must match ``yyyy-MM``."""
    periods = sorted(set(periods))
    if malformed := [
        period
        for period in periods
        if not re.fullmatch(r"\+?\d{4,}-(0[1-9]|1[0-2])", period)
    ]:
        raise ValueError(f"periods are written yyyy-MM, unlike {', '.join(malformed)}")
    return periods


def resolve_legal_entity(entities: Mapping[str, ClientScope]) -> Column:
    """Return the name of the first entity whose scope matches the row, or null if none does."""
    return F.coalesce(
        *(F.when(scope.covers(), name) for name, scope in entities.items())
    )


def filter_client_scope(df: DataFrame, scope: ClientScope | None) -> DataFrame:
    """Keep rows in the client scope, or all rows if ``scope`` is None."""
    return df.filter(scope.covers()) if scope else df


def filter_date_range(
    df: DataFrame, date_col: ColumnOrName, date_range: DateRange | None
) -> DataFrame:
    """Keep rows in the date range, or all rows with a non-null date if ``date_range`` is None."""
    return df.filter(
        date_range.covers(date_col) if date_range else F.isnotnull(date_col)
    )


def filter_months(
    df: DataFrame,
    date_col: ColumnOrName,
    year: int | None = None,
    months: Iterable[int] = (),
) -> DataFrame:
    """Keep rows dated in ``year`` and ``months``, both optional. Months need not be consecutive."""
    df = filter_date_range(
        df, date_col, DateRange(date(year, 1, 1), date(year, 12, 31)) if year else None
    )
    months = list(months)
    return df.filter(F.month(date_col).isin(months)) if months else df


def filter_not_null(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown to the scan."""
    return df.filter(all_of(map(F.isnotnull, columns)))


def filter_contains(df: DataFrame, column: ColumnOrName, substring: str) -> DataFrame:
    """Keep rows where ``column`` contains ``substring``, ignoring case."""
    return df.filter(contains_any(column, substring))


def filter_prefix(
    df: DataFrame, column: ColumnOrName, prefixes: Sequence[str]
) -> DataFrame:
    """Keep rows where ``column`` starts with any of ``prefixes``, ignoring case."""
    return df.filter(starts_with_any(column, *prefixes))


def filter_positive(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Keep rows where ``column`` is a number or numeric string greater than zero."""
    return df.filter(as_column(column).try_cast("decimal(38,12)") > 0)


def filter_excluding(
    df: DataFrame, exclusions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop rows where any listed column is null or contains one of its excluded substrings."""
    return df.filter(
        all_of(
            ~contains_any(column, *substrings)
            for column, substrings in exclusions.items()
        )
    )


def drop_matching(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))
