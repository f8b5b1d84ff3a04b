"""Column expressions for date parsing, date differences and reporting periods."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName, as_column

# Spark date format -> regex that the input must match. Checking the regex first keeps
# malformed values out of the parser, where every failure incurs the cost of an exception.
DATE_FORMATS = {
    "d/M/yyyy": r"\d{1,2}/\d{1,2}/(?!0000)\d{4}",
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d{2}-\d{2}",
}
PERIOD_FORMAT = "yyyy-MM"
# Month names as they appear in client reports.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def parse_date(text: ColumnOrName, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse the leading date in a string, ignoring any time component. Returns null if unparseable."""
    date_str = F.substring_index(F.trim(text), " ", 1)
    return F.coalesce(
        *(
            F.when(date_str.rlike(rf"\A{regex}\z"), F.try_to_date(date_str, fmt))
            for fmt, regex in formats.items()
        )
    )


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``, as expected by client spreadsheets."""
    return F.date_format(date_col, "dd/MM/yyyy")


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(end, start)


def business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` to ``end`` inclusive. Holidays are not excluded.

    If ``end`` is before ``start``, returns the negated count of business days strictly between them.
    """
    start_weekday = F.weekday(start)
    end_weekday = F.weekday(end)
    workdays_per_week = F.lit(5)
    weeks_between_mondays = (F.datediff(end, start) + start_weekday - end_weekday) / 7
    workdays_through_end = weeks_between_mondays * workdays_per_week + F.least(
        end_weekday + 1, workdays_per_week
    )
    return (workdays_through_end - F.least(start_weekday, workdays_per_week)).cast(
        "int"
    )


def elapsed_business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``business_days`` minus 1 (so -1 within a single weekend), or 0 if ``end`` is before ``start``."""
    return F.when(calendar_days(start, end) < 0, 0).otherwise(
        business_days(start, end) - 1
    )


def relative_day(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the report label for a date before, on or after ``as_of``."""
    offset = calendar_days(F.lit(as_of), date_col)
    return (
        F.when(offset < 0, "Es anterior")
        .when(offset == 0, "Es hoy")
        .when(offset > 0, "Es posterior")
    )


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def period_of(date_col: ColumnOrName) -> Column:
    """Format a date as a ``yyyy-MM`` period."""
    return F.date_format(as_column(date_col).cast("date"), PERIOD_FORMAT)


def first_day_of(period: ColumnOrName) -> Column:
    """Return the first day of a ``yyyy-MM`` period."""
    return F.to_date(F.concat(period, F.lit("-01")))


def bimonthly_period_of(date_col: ColumnOrName) -> Column:
    """Return the first month of the date's two-month period (January-February, March-April, etc.) as ``yyyy-MM``."""
    return period_of(F.add_months(date_col, F.month(date_col) % 2 - 1))


def month_name(date_col: ColumnOrName) -> Column:
    """Return the Spanish month name for a date."""
    return F.elt(F.month(date_col), *map(F.lit, MONTH_NAMES))


def period_label(date_col: ColumnOrName) -> Column:
    """Format a date's month as a report heading, e.g. ``SEPTIEMBRE 2025``."""
    return F.concat(
        F.upper(month_name(date_col)), F.lit(" "), F.year(date_col).cast("string")
    )
