"""Column expressions for invoice due dates and aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_days
from quayside.functions.money import or_zero
from quayside.functions.text import ColumnOrName, as_column

OVERDUE = "VENCIDO"
CURRENT = "CORRIENTE"
UNDATED = "SIN FECHA"


def due_date(invoiced_on: ColumnOrName, credit_days: ColumnOrName) -> Column:
    """Add the client's credit days to the invoice date, treating null credit days as 0."""
    return F.date_add(invoiced_on, or_zero(credit_days))


def days_overdue(due_on: ColumnOrName, as_of: date) -> Column:
    """Return the number of days past the due date, negative if not yet due."""
    return calendar_days(due_on, F.lit(as_of))


def aging_status(days_past_due: ColumnOrName) -> Column:
    """Classify an invoice as overdue (on or after its due date), current (before it) or undated (no due date)."""
    days_past_due = as_column(days_past_due)
    return (
        F.when(days_past_due >= 0, OVERDUE)
        .when(days_past_due < 0, CURRENT)
        .otherwise(UNDATED)
    )


def due_alert(days_past_due: ColumnOrName, horizon_days: int = 7) -> Column:
    """Return ``overdue`` from the due date on, ``due_soon`` if fewer than ``horizon_days`` remain, otherwise null."""
    days_past_due = as_column(days_past_due)
    return F.when(days_past_due >= 0, "overdue").when(
        days_past_due > -horizon_days, "due_soon"
    )


def display_days_overdue(days_past_due: ColumnOrName) -> Column:
    """Return days overdue for display on a statement, clamped to 0 for current invoices."""
    days_past_due = as_column(days_past_due)
    return F.when(days_past_due < 0, 0).otherwise(days_past_due)
