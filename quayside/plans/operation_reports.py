"""Per-declaration client reports: operation times and correspondent operations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import customs
from quayside.functions.dates import relative_day
from quayside.operators.filters import ClientScope, DateRange, filter_contains
from quayside.plans import clearance
from quayside.plans.defaults import CORRESPONDENT_YEARS, CUT_OFF
from quayside.plans.goods import (
    PARTNER_CLASS_RULES,
    classify_goods,
    resolve_description,
)
from quayside.sources.sinks import write_report
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import new_shared_path

GOODS_TABLES = ("entry_references", "goods_catalog", "label_rules")
BILLING_DATES = ("received_on", "invoiced_on", "stamped_on")
DECLARATION_COLUMNS = (
    "reference",
    "declaration_no",
    "declaration_code",
    "operation_type",
    "customs_office",
    "client",
    "business_unit",
    "master_waybill",
    "house_waybill",
)
BASE_COLUMNS = (
    "operation_id",
    "catalog_class",
    "period",
    "paid_on",
    "branch",
    "branch_type",
    *DECLARATION_COLUMNS,
)
GOODS_COLUMNS = ("goods", "goods_class", "family")
SHARED_INPUTS = (
    "operation_id",
    *clearance.PAID_DATE_COLUMNS,
    *DECLARATION_COLUMNS,
    "goods",
    "crossing_date",
    "delay_reason",
    "delay_reason_other",
)
TIMES_INPUTS = (*SHARED_INPUTS, "carrier", *clearance.STAGE_DATES.values())
TIMES_COLUMNS = (
    *BASE_COLUMNS,
    "carrier",
    *GOODS_COLUMNS,
    *clearance.LEAD_TIMES,
    *clearance.BANDS,
    "reason",
    "completeness",
    "relative_day",
)
TIMES_ORDER = ("period", "operation_id", "catalog_class")
CORRESPONDENT_COLUMNS = (
    *BASE_COLUMNS,
    *GOODS_COLUMNS,
    "entered_on",
    "crossing_date",
    *BILLING_DATES,
    "reason",
)


def build_operation_times(
    operations: DataFrame,
    entries: DataFrame | None,
    catalog: DataFrame,
    rules: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    as_of: date = CUT_OFF,
) -> DataFrame:
    """Return paid operations enriched with goods labels, lead times, lead time bands and status."""
    paid_df = clearance.paid_operations(operations, scope, dates)
    classified_df = classify_goods(
        resolve_description(paid_df, entries, bool(scope or dates)), catalog, rules
    )
    times_df = clearance.with_status(
        clearance.with_bands(clearance.with_lead_times(classified_df))
    )
    return times_df.withColumns(
        {
            "branch_type": customs.branch_type(),
            "relative_day": relative_day("paid_on", as_of),
        }
    )


def build_correspondent_operations(
    operations: DataFrame,
    entries: DataFrame | None,
    catalog: DataFrame,
    rules: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    rule_set: str = PARTNER_CLASS_RULES,
) -> DataFrame:
    """Return paid operations from correspondent branches, enriched with goods labels and billing dates."""
    paid_df = clearance.paid_operations(
        filter_contains(operations, "branch", customs.CORRESPONDENTS), scope, dates
    )
    classified_df = classify_goods(
        resolve_description(paid_df, entries, bool(scope or dates)),
        catalog,
        rules,
        rule_set,
    )
    parsed_df = clearance.with_dates(classified_df, "entered_on", *BILLING_DATES)
    return parsed_df.withColumns(
        {"branch_type": customs.branch_type(), "reason": customs.delay_reason()}
    )


def operation_times_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    as_of: date = CUT_OFF,
    ordered: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write each declaration's per-stage lead times and goods, partitioned by month.

    If ``ordered`` is set, rows are sorted by operation within each month's files.
    """
    operations = read_table(spark, data_dir, "operations", TIMES_INPUTS)
    report_df = build_operation_times(
        operations, *read_tables(spark, data_dir, *GOODS_TABLES), scope, dates, as_of
    )
    output = output or new_shared_path(spark, "operation-times")
    periods = dates.periods if dates else ()
    return write_report(
        report_df.select(*TIMES_COLUMNS),
        output,
        periods,
        sort_by=TIMES_ORDER if ordered else (),
    )


def correspondent_operations_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange = CORRESPONDENT_YEARS,
    rule_set: str = PARTNER_CLASS_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write client operations cleared by other agencies, with their billing dates, partitioned by month."""
    raw_date_columns = (
        clearance.STAGE_DATES[name] for name in ("entered_on", *BILLING_DATES)
    )
    operations = read_table(
        spark, data_dir, "operations", (*SHARED_INPUTS, *raw_date_columns)
    )
    correspondent_df = build_correspondent_operations(
        operations, *read_tables(spark, data_dir, *GOODS_TABLES), scope, dates, rule_set
    )
    report_df = correspondent_df.select(*CORRESPONDENT_COLUMNS)
    return write_report(
        report_df,
        output or new_shared_path(spark, "correspondent-operations"),
        dates.periods,
    )
