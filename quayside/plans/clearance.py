"""Customs clearance dates, lead times, duration bands and status for each operation.

All transformations are row-level and need no shuffle.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import customs
from quayside.functions.customs import duration_bucket
from quayside.functions.dates import (
    business_days,
    calendar_days,
    elapsed_business_days,
    parse_date,
    period_of,
    relative_day,
)
from quayside.functions.keys import normalized_key, invoice_number
from quayside.functions.text import empty_to_null, is_blank
from quayside.operators.filters import (
    ClientScope,
    DateRange,
    filter_client_scope,
    filter_date_range,
)
from quayside.plans.defaults import CUT_OFF
from quayside.session import run_concurrently
from quayside.sources.sinks import (
    read_report,
    list_stored_periods,
    write_report,
    write_table,
)
from quayside.sources.tables import read_table
from quayside.workspace import new_shared_path

# Maps each stage's parsed date column to its raw string column.
STAGE_DATES = {
    "entered_on": "entry_date",
    "declared_on": "declaration_pay_date",
    "delivered_on": "delivery_date",
    "received_on": "billing_receipt_date",
    "invoiced_on": "invoice_date",
    "stamped_on": "stamp_date",
}
PAID_DATE_COLUMNS = ("branch", "pay_date", "partner_pay_date")
TYPED_LOAD_INPUTS = (
    "operation_id",
    "reference",
    "invoice_series",
    "invoice_folio",
    *PAID_DATE_COLUMNS,
)
LEAD_TIMES = (
    "entry_to_payment",
    "entry_to_crossing",
    "entry_to_delivery",
    "entry_to_stamp",
    "payment_to_crossing",
    "entry_to_payment_calendar",
    "crossing_to_delivery",
    "delivery_to_receipt",
    "delivery_to_invoice",
    "receipt_to_stamp",
)
BANDS = (
    "payment_band",
    "crossing_band",
    "delivery_band",
    "stamp_band",
    "release_band",
    "transit_band",
    "invoice_band",
)


def paid_operations(
    operations: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Return in-scope operations with duties paid within ``dates``, adding ``paid_on`` and ``period``."""
    # The paid date comes from one of two columns. Filtering on both lets predicate pushdown skip row groups.
    date_filter = dates.covers if dates else F.isnotnull
    candidates = filter_client_scope(operations, scope).filter(
        date_filter("pay_date") | date_filter("partner_pay_date")
    )
    paid = filter_date_range(
        candidates.withColumn("paid_on", customs.effective_pay_date()), "paid_on", dates
    )
    return paid.withColumn("period", period_of("paid_on"))


def filter_billed_operations(
    operations: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Return in-scope operations invoiced within ``dates``, adding ``invoiced_on`` and ``period``."""
    billed = filter_date_range(
        with_dates(filter_client_scope(operations, scope), "invoiced_on"),
        "invoiced_on",
        dates,
    )
    return billed.withColumn("period", period_of("invoiced_on"))


def with_dates(operations: DataFrame, *names: str) -> DataFrame:
    """Parse and add the named ``STAGE_DATES`` columns, skipping any that already exist."""
    existing = set(operations.columns)
    return operations.withColumns(
        {name: parse_date(STAGE_DATES[name]) for name in names if name not in existing}
    )


def payment_days() -> Column:
    """Return the business days from ``entered_on`` to ``paid_on``."""
    return business_days("entered_on", "paid_on")


def crossing_days() -> Column:
    """Return the business days elapsed from ``entered_on`` to the customs crossing."""
    return elapsed_business_days("entered_on", "crossing_date")


def with_lead_times(operations: DataFrame) -> DataFrame:
    """Add the stage dates and the ten ``LEAD_TIMES``.

    An unparseable date yields null, but three of the lead times default to 0 when their raw date is
    blank. Correspondents bill on delivery, so their delivery date is used as the invoice date.
    """
    billed_on = _for_correspondents("delivered_on", otherwise="invoiced_on")
    parsed = with_dates(operations, *STAGE_DATES).withColumn(
        "paid_on", customs.effective_pay_date()
    )
    return parsed.withColumns(
        {
            "entry_to_payment": payment_days(),
            "entry_to_crossing": crossing_days(),
            "entry_to_delivery": _if_blank(
                "delivery_date",
                0,
                calendar_days(_delivery_start_date(), "delivered_on"),
            ),
            "entry_to_stamp": _if_blank(
                "entry_date", 0, business_days("entered_on", "stamped_on")
            ),
            "payment_to_crossing": _if_blank(
                "declaration_pay_date", 0, business_days("declared_on", "crossing_date")
            ),
            "entry_to_payment_calendar": calendar_days("entered_on", "paid_on"),
            "crossing_to_delivery": calendar_days("crossing_date", "delivered_on"),
            "delivery_to_receipt": calendar_days("delivered_on", "received_on"),
            "delivery_to_invoice": business_days("delivered_on", billed_on),
            "receipt_to_stamp": business_days("received_on", "stamped_on"),
        }
    )


def with_bands(lead_times: DataFrame) -> DataFrame:
    """Add the seven ``BANDS`` to the result of ``with_lead_times``.

    Client workbooks filter on the labels, so each band's spelling must be preserved. Three bands
    are also calculated slightly differently from their corresponding lead times.
    """
    delivery_days = business_days(_delivery_start_date(), "delivered_on")
    return lead_times.withColumns(
        {
            "payment_band": duration_bucket(
                "entry_to_payment", "16 o más días", invalid="16 o más días"
            ),
            "crossing_band": duration_bucket(
                business_days("entered_on", "crossing_date") - 1, "16 o más días"
            ),
            "delivery_band": _if_blank(
                "delivery_date",
                "Sin Dato",
                duration_bucket(
                    delivery_days, "mas de 16 dias", "SIN FECHA DE ENTREGA"
                ),
            ),
            "stamp_band": _if_blank(
                "entry_date", "Sin Dato", duration_bucket("entry_to_stamp")
            ),
            "release_band": _if_blank(
                "declaration_pay_date",
                "Sin Dato",
                duration_bucket("payment_to_crossing"),
            ),
            "transit_band": _if_blank(
                "delivery_date",
                "SIN DATO",
                duration_bucket("crossing_to_delivery", invalid="Sin dato"),
            ),
            "invoice_band": duration_bucket(
                calendar_days("delivered_on", "invoiced_on")
            ),
        }
    )


def with_target_status(operations: DataFrame) -> DataFrame:
    """Add ``branch_type`` and ``target_status``, which shows whether the crossing met that branch type's target."""
    classified = with_dates(operations, "entered_on").withColumn(
        "branch_type", customs.branch_type()
    )
    return classified.withColumn(
        "target_status", customs.target_status(crossing_days(), "branch_type")
    )


def with_status(operations: DataFrame) -> DataFrame:
    """Add ``completeness``, the ``status`` derived from it, and the delay ``reason``."""
    completeness = customs.completeness_code(
        "delivery_date", "delivered_on", "invoice_date"
    )
    return (
        with_dates(operations, "delivered_on")
        .withColumns({"reason": customs.delay_reason(), "completeness": completeness})
        .withColumn("status", customs.completeness_status())
    )


def parse_operations(operations: DataFrame) -> DataFrame:
    """Add typed keys and dates, a ``bad_fields`` list of unparseable date columns, and a ``reject_reason``.

    ``reference`` is normalized, and its original value is kept in ``raw_reference``.
    """
    parsed = with_dates(operations, *STAGE_DATES).withColumns(
        {
            "raw_reference": F.col("reference"),
            "reference": normalized_key("reference"),
            "invoice_key": empty_to_null(invoice_number()),
            "paid_on": customs.effective_pay_date(),
        }
    )
    bad_fields = (
        F.when(F.isnull(date_col) & ~is_blank(raw_col), raw_col)
        for date_col, raw_col in STAGE_DATES.items()
    )
    return parsed.withColumns(
        {
            "period": period_of("paid_on"),
            "bad_fields": F.sort_array(F.array_compact(F.array(*bad_fields))),
            "reject_reason": F.when(F.isnull("reference"), "no_reference").when(
                F.isnull("paid_on"), "no_paid_date"
            ),
        }
    )


def read_typed_operations(spark: SparkSession, path: str) -> DataFrame:
    """Read all operations written by ``operations_typed_load``, so that date filters can be pushed down.

    Quarantined rows are included because an operation with no paid date may still have been invoiced.
    """
    accepted = read_report(spark, f"{path}/operations", "typed operations")
    typed = accepted.unionByName(spark.read.parquet(f"{path}/quarantine"))
    return typed.withColumn("reference", F.col("raw_reference")).drop(
        "raw_reference", "period", "paid_on"
    )


def _if_blank(column: str, default: int | str, otherwise: Column) -> Column:
    return F.when(is_blank(column), default).otherwise(otherwise)


def _for_correspondents(column: str, otherwise: str) -> Column:
    return F.when(customs.is_correspondent(), F.col(column)).otherwise(F.col(otherwise))


def _delivery_start_date() -> Column:
    """Return the start of the delivery lead time: entry, or the crossing for correspondents, who hand over there."""
    return _for_correspondents("crossing_date", otherwise="entered_on")


def clearance_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between entry, payment, crossing, delivery and billing for each operation."""
    return with_lead_times(read_table(spark, data_dir, "operations")).select(
        "operation_id", *LEAD_TIMES
    )


def lead_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration band labels of seven clearance stages for each operation."""
    return with_bands(
        with_lead_times(read_table(spark, data_dir, "operations"))
    ).select("operation_id", *BANDS)


def operation_status(
    spark: SparkSession, data_dir: str, *, as_of: date = CUT_OFF
) -> DataFrame:
    """Report whether each operation was on time, both by completeness and by its crossing target."""
    return with_target_status(
        with_status(read_table(spark, data_dir, "operations"))
    ).select(
        "operation_id",
        "branch_type",
        "reason",
        "completeness",
        "status",
        "target_status",
        relative_day(customs.effective_pay_date(), as_of).alias("relative_day"),
    )


def operations_typed_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load operations into a typed table partitioned by period, and quarantine invalid rows.

    Both outputs keep every raw column. This is a full load that overwrites all previously stored data.
    """
    output = output or new_shared_path(spark, "typed-operations")
    required_columns = (*TYPED_LOAD_INPUTS, *STAGE_DATES.values())
    typed = parse_operations(
        read_table(spark, data_dir, "operations", required_columns)
    )
    table_path = f"{output}/operations"
    is_valid = F.isnull("reject_reason")
    accepted, rejected = run_concurrently(
        partial(
            write_report,
            typed.filter(is_valid),
            table_path,
            list_stored_periods(spark, table_path),
        ),
        partial(write_table, typed.filter(~is_valid), f"{output}/quarantine"),
    )
    return accepted.unionByName(rejected).select(
        "operation_id",
        "reference",
        "invoice_key",
        "period",
        "paid_on",
        *STAGE_DATES,
        "bad_fields",
        "reject_reason",
    )
