"""One-to-one matching of expense lines to the correspondent's bills.

``unified_ledger`` duplicates a line for every matching bill and allows one bill to match several lines. This
module uses each bill at most once and never duplicates a line, so ledger totals are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_days
from quayside.functions.keys import stripped_key
from quayside.functions.money import or_zero
from quayside.operators.assignment import pair_by_day
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_prefilter
from quayside.plans.documents import PORTAL_TEXT_COLUMNS, clean_portal
from quayside.plans.ledger import (
    EXPENSE,
    LEDGER_INPUTS,
    build_expense_lines,
    get_ledger_operations,
)
from quayside.session import run_concurrently
from quayside.sources.sinks import (
    read_report,
    list_stored_periods,
    write_report,
    write_table,
)
from quayside.sources.tables import read_table, read_optional_table
from quayside.workspace import new_shared_path, stage_table

LINE_ID = ("operation_id", "payment_id")
OWN_COLUMNS = (*LINE_ID, "period", "reference", "total")
BILLED_COLUMNS = ("paid_on", *PORTAL_TEXT_COLUMNS)


def assign_bills(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Add the matched bill's ``portal_id``, if any, and the ``gap_days`` between paid dates to each expense line.

    Lines and accepted bills with the same shipment and amount are matched by paid date using ``pair_by_day``.
    The bill's non-null ``BILLED_COLUMNS`` values override the line's. Pass materialized tables.
    """
    shipment_key = stripped_key("reference")
    day = F.col("paid_on").alias("day")
    candidate_lines = bloom_prefilter(lines, shipment_key, bills, "reference").select(
        shipment_key.alias("reference"),
        or_zero("total").alias("amount"),
        day,
        F.struct(*LINE_ID).alias("id"),
    )
    candidate_bills = bills.select(
        "reference", "amount", day, F.col("portal_id").alias("id")
    )
    pairs = pair_by_day(
        candidate_lines, candidate_bills, ["reference", "amount"]
    ).selectExpr("left_id.*", "right_id AS portal_id")
    matched_bills = pairs.join(
        bills.select("portal_id", F.struct(*BILLED_COLUMNS).alias("bill")), "portal_id"
    )
    gap_days = F.abs(calendar_days("paid_on", "bill.paid_on"))
    overrides = {name: F.coalesce(f"bill.{name}", name) for name in BILLED_COLUMNS}
    return (
        lookup(lines, matched_bills, LINE_ID)
        .withColumns({"gap_days": gap_days, **overrides})
        .drop("bill")
    )


def portal_bill_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each expense line with its nearest portal bill by date, and write unmatched bills separately.

    Lines are read from the ledger at ``ledger_path`` if given, otherwise built from operations and payments.
    """
    output = output or new_shared_path(spark, "bill-assignment")

    def read_lines() -> DataFrame:
        if ledger_path:
            ledger = read_report(spark, ledger_path, "expense ledger")
            return ledger.filter(F.col("kind") == EXPENSE).select(
                *OWN_COLUMNS, *BILLED_COLUMNS
            )
        ledger_operations = get_ledger_operations(
            read_table(spark, data_dir, "operations", LEDGER_INPUTS)
        )
        expenses = build_expense_lines(
            ledger_operations, read_table(spark, data_dir, "payments")
        )
        return stage_table(
            expenses.select(*OWN_COLUMNS, *BILLED_COLUMNS), "expense-lines"
        )

    def read_bills() -> DataFrame:
        portal_bills = clean_portal(
            read_optional_table(spark, data_dir, "portal_invoices")
        )
        return stage_table(
            portal_bills.filter("accepted").drop("accepted"), "portal-bills"
        )

    lines, bills = run_concurrently(read_lines, read_bills)
    assigned_lines = assign_bills(lines, bills).select(
        *OWN_COLUMNS, "portal_id", "gap_days", *BILLED_COLUMNS
    )
    stored_lines = write_report(
        assigned_lines, f"{output}/lines", list_stored_periods(spark, f"{output}/lines")
    )
    write_table(
        bills.join(stored_lines, "portal_id", "left_anti"), f"{output}/unused_bills"
    )
    return stored_lines
