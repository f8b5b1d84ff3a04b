"""Cleaning functions and predicates for manually entered text.

Case and padding are insignificant throughout the broker's data, but accents are significant.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NO_DATA = "S/D"
# Sentinel values for missing data in manual input and earlier exports.
PLACEHOLDERS = (NO_DATA, "NAN", "NONE")
# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def stripped(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace. ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Strip the text and collapse each run of internal whitespace to a single space."""
    return F.regexp_replace(stripped(text), r"(?U)\s+", " ")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase database text for comparison."""
    return F.upper(F.trim(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return null_to_empty(F.trim(text)) == ""


def is_missing(
    text: ColumnOrName, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Check whether the text is blank or a placeholder such as ``S/D``. Never returns null."""
    return null_to_empty(normalize_text(text)).isin("", *placeholders)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values untrimmed."""
    return F.when(F.trim(text) != "", as_column(text))


def sentinel_to_null(
    text: ColumnOrName, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace blank text and placeholders with null, leaving other values unchanged."""
    return F.when(~is_missing(text, placeholders), as_column(text))


def first_non_blank(*columns: ColumnOrName) -> Column:
    """Return the first non-blank value, or the last value unchanged if all are blank."""
    return F.coalesce(*map(blank_to_null, columns[:-1]), columns[-1])


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case. Returns null for null text."""
    upper_text = F.upper(text)
    return any_of(upper_text.contains(substring.upper()) for substring in substrings)


def starts_with_any(text: ColumnOrName, *prefixes: str) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring case. Returns null for null text."""
    upper_text = F.upper(text)
    return any_of(upper_text.startswith(prefix.upper()) for prefix in prefixes)


def count_items(text: ColumnOrName) -> Column:
    """Count the items in a comma-separated list, including empty ones. Returns 0 for blank text."""
    return F.when(is_blank(text), 0).otherwise(F.regexp_count(text, F.lit(",")) + 1)


def distinct_items(text: ColumnOrName) -> Column:
    """Split a comma-separated list into an array of distinct, trimmed, non-empty items."""
    return F.array_distinct(F.array_remove(F.split(F.trim(text), " *, *"), ""))
