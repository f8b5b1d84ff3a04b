"""Exact monetary arithmetic. Amounts are decimals end to end and use half-even (banker's) rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName, as_column, null_to_empty

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
# Placeholders for missing amounts in exported data.
EMPTY_AMOUNTS = ("", "nan", "None")


def parse_money(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse an amount such as ``$ 4,524.79``. Empty input gives 0; invalid input gives null or raises if ``strict``."""
    cleaned = F.regexp_replace(null_to_empty(text), r"(?U)[$,\s]", "")
    # Past the third decimal place, tie-breaking only depends on whether any digit is non-zero.
    # Collapsing those digits into one sticky digit keeps the cast from rounding before bround does.
    truncated = F.regexp_replace(cleaned, r"(?<=\.\d{3})0*[1-9]\d*", "1")
    rounded = F.bround(truncated.try_cast("decimal(24,4)"), 2)
    is_numeric = cleaned.rlike(r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z")
    amount = (
        F.when(cleaned.isin(*EMPTY_AMOUNTS), 0)
        .when(is_numeric, rounded)
        .try_cast(MONEY)
    )
    return (
        F.coalesce(amount, F.raise_error(F.concat(F.lit("not an amount: "), text)))
        if strict
        else amount
    )


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum amounts across rows, optionally filtered by ``condition``. Returns 0 if there are none."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return or_zero(F.sum(filtered_amount)).cast(MONEY_TOTAL)


def divide_half_even(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round to the nearest integer, with ties to even. Returns null for a zero divisor.

    Rounding uses the exact remainder because a decimal quotient is already rounded, which could
    turn a value just below one half into a tie.
    """
    numerator = F.abs(dividend)
    denominator = F.nullif(F.abs(divisor), F.lit(0))
    quotient = F.call_function("div", numerator, denominator)
    midpoint_diff = numerator % denominator * 2 - denominator
    rounded = quotient + F.when(midpoint_diff > 0, 1).when(
        midpoint_diff == 0, quotient % 2
    ).otherwise(0)
    return rounded * (F.signum(dividend) * F.signum(divisor)).cast("bigint")


def whole_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an integer percentage of ``total``, or 0 if the total is 0."""
    return or_zero(divide_half_even(as_column(part) * 100, total))


def equal_share(amount: ColumnOrName, num_shares: ColumnOrName) -> Column:
    """Divide an amount by ``num_shares``, rounding to the nearest cent."""
    cents = divide_half_even(as_column(amount) * 100, num_shares)
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY_TOTAL)
