"""The expense ledger: what vendors and the agency charged on each shipment of a correspondent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import CORRESPONDENTS, DOCUMENTED_PREFIXES
from quayside.functions.dates import format_date, parse_date
from quayside.functions.keys import (
    normalized_key,
    header_key,
    invoice_key,
    invoice_number,
)
from quayside.functions.money import MONEY, sum_money
from quayside.functions.text import (
    ColumnOrName,
    contains_any,
    normalize_text,
    starts_with_any,
)
from quayside.operators.columns import (
    Layout,
    project_layout,
    require_columns,
    union_by_name,
)
from quayside.operators.filters import (
    ClientScope,
    DateRange,
    drop_matching,
    filter_contains,
    filter_excluding,
)
from quayside.operators.joins import lookup
from quayside.operators.ordering import RowNumber, apply_group_windows, sort_report
from quayside.operators.prefilter import bloom_prefilter
from quayside.operators.skew import find_hot_keys
from quayside.plans.clearance import filter_billed_operations, read_typed_operations
from quayside.plans.defaults import CLIENT_GROUP, CLIENT_GROUP_PERIODS
from quayside.session import run_concurrently
from quayside.sources.sinks import CSV, read_report, write_report, write_table
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import new_shared_path, stage_table

EXPENSE, FEE = "expense", "fee"
AGENCY = "AGENCIA ADUANAL"
AGENCY_FEE = "HONORARIOS DE AGENCIA"
TREASURY = "TESORERIA DE LA FEDERACION"
TRADE_TAXES = "IMPUESTOS AL COMERCIO EXTERIOR"
# Values, keyed by column, that identify payments not rebilled as third-party expenses.
EXPENSE_EXCLUSIONS = {
    "vendor": [TREASURY],
    "concept": ["RECTIFICACION DE PEDIMENTO", "SERVICIOS CORRESPONSALES"],
}
NO_REFERENCE = "SIN REFERENCIA"

BILL_TABLES = ("payments", "invoices", "invoice_stamps")
AMOUNTS = ("subtotal", "vat", "withholding", "total")
SHIPMENT_COLUMNS = (
    "operation_type",
    "importer",
    "paid_on",
    "customs_office",
    "reference",
    "declaration_no",
    "goods",
    "declaration_code",
)
BILL_COLUMNS = ("billed_on", "invoice_no", "vendor", "concept", "uuid", *AMOUNTS)
EXPORT_COLUMNS = (*SHIPMENT_COLUMNS, *BILL_COLUMNS)
LEDGER_COLUMNS = ("period", "kind", "operation_id", "payment_id", *EXPORT_COLUMNS)
LEDGER_ORDER = ("reference", "operation_type", "kind", "operation_id", "payment_id")
LEDGER_INPUTS = """
    operation_id branch operation_type importer customs_office reference declaration_no goods declaration_code
    declaration_pay_date invoice_date invoice_series invoice_folio fee_subtotal fee_vat fee_total fee_balance
""".split()


def get_ledger_operations(
    operations: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Return billed operations from correspondent branches, with the declaration payment date as ``paid_on``."""
    billed = filter_billed_operations(
        filter_contains(operations, "branch", CORRESPONDENTS), scope, dates
    )
    return billed.withColumn("paid_on", parse_date("declaration_pay_date"))


def select_vendor_bills(payments: DataFrame, *key_cols: str) -> DataFrame:
    """Select ``key_cols`` and the report columns of payments rebilled to clients. Requires ``billed_on``."""
    return filter_excluding(payments, EXPENSE_EXCLUSIONS).select(
        *key_cols, "payment_id", *BILL_COLUMNS
    )


def build_expense_lines(billed: DataFrame, payments: DataFrame) -> DataFrame:
    """Join ``get_ledger_operations`` output to vendor bills on the invoice key, producing one line per pair.

    The join is salted to handle skew: a client's standing account puts many bills on one invoice.
    """
    shipments = billed.select(
        "period", "operation_id", *SHIPMENT_COLUMNS, invoice_key().alias("invoice")
    )
    parsed_payments = payments.withColumns(
        {
            "invoice": normalize_text("invoice_key"),
            "billed_on": parse_date("expense_date"),
        }
    )
    return to_expense_lines(
        lookup(
            shipments,
            select_vendor_bills(parsed_payments, "invoice"),
            ["invoice"],
            "inner",
            salt="table",
        )
    )


def to_expense_lines(operation_bills: DataFrame) -> DataFrame:
    """Convert joined operation and vendor bill rows to ledger lines.

    Trade taxes are excluded for the two documented correspondents, which report them separately.
    """
    is_reported_separately = contains_any("concept", TRADE_TAXES) & starts_with_any(
        "reference", *DOCUMENTED_PREFIXES
    )
    return (
        drop_matching(operation_bills, is_reported_separately)
        .withColumn("kind", F.lit(EXPENSE))
        .select(*LEDGER_COLUMNS)
    )


def build_fee_lines(
    billed: DataFrame, invoices: DataFrame, stamps: DataFrame
) -> DataFrame:
    """Build agency fee lines for billed operations, one per matching invoice header and tax stamp."""
    headers = invoices.select("invoice_id", header_key().alias("invoice"))
    invoiced, hot_keys = run_concurrently(
        lambda: lookup(billed, headers, {"invoice": invoice_key()}, salt="table"),
        lambda: find_hot_keys(stamps.filter(F.isnotnull("invoice_id")), ["invoice_id"]),
    )
    return to_fee_lines(
        lookup(
            invoiced,
            stamps.select("invoice_id", "uuid"),
            ["invoice_id"],
            salt="table",
            hot=hot_keys,
        )
    )


def to_fee_lines(stamped_operations: DataFrame) -> DataFrame:
    """Add the agency fee columns to operations already joined to their tax stamp ``uuid``."""
    return stamped_operations.withColumns(
        {
            "kind": F.lit(FEE),
            "billed_on": F.col("invoiced_on"),
            "invoice_no": invoice_number(),
            "vendor": F.lit(AGENCY),
            "concept": F.lit(AGENCY_FEE),
            "subtotal": F.col("fee_subtotal"),
            "vat": F.col("fee_vat"),
            "withholding": F.lit(0).cast(MONEY),
            "total": F.coalesce("fee_total", "fee_balance"),
        }
    )


def union_expenses_and_fees(expenses: DataFrame, fees: DataFrame) -> DataFrame:
    """Union expense and fee lines into a single ledger."""
    return union_by_name([expenses, project_layout(fees, LEDGER_COLUMNS, strict=False)])


def build_ledger(
    operations: DataFrame,
    payments: DataFrame,
    invoices: DataFrame,
    stamps: DataFrame,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Build the ledger of expense and fee lines, using the agency invoice month as the period.

    If ``scope`` or ``dates`` is given, Bloom filters prune unrelated payments, headers and stamps at scan time.
    """
    billed = get_ledger_operations(operations, scope, dates)
    if scope or dates:
        invoice_keys = stage_table(
            billed.select(invoice_key().alias("invoice")), "invoices"
        )
        key_count = invoice_keys.count()
        payments = bloom_prefilter(
            payments, normalize_text("invoice_key"), invoice_keys, "invoice", key_count
        )
        invoices = stage_table(
            bloom_prefilter(invoices, header_key(), invoice_keys, "invoice", key_count),
            "headers",
        )
        stamps = bloom_prefilter(stamps, "invoice_id", invoices, "invoice_id")
    expenses, fees = run_concurrently(
        lambda: build_expense_lines(billed, payments),
        lambda: build_fee_lines(billed, invoices, stamps),
    )
    return union_expenses_and_fees(expenses, fees)


def ledger_from_tables(
    spark: SparkSession,
    data_dir: str,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    typed_path: str | None = None,
) -> DataFrame:
    """Run ``build_ledger`` on the tables in ``data_dir``, reading operations from ``typed_path`` if given."""
    if typed_path:
        operations = require_columns(
            read_typed_operations(spark, typed_path), LEDGER_INPUTS, "operations"
        )
    else:
        operations = read_table(spark, data_dir, "operations", LEDGER_INPUTS)
    bill_tables = read_tables(spark, data_dir, *BILL_TABLES)
    return build_ledger(operations, *bill_tables, scope, dates)


def write_indexed_ledger(
    ledger: DataFrame, output: str, periods: Sequence[str] = ()
) -> DataFrame:
    """Write a ledger optimized for point lookups by shipment and return its index of per-shipment totals.

    Partitioning by shipment would create millions of small files. Each period is sorted by shipment
    key (``piece``) instead, so ``read_shipment_lines`` can skip row groups that do not contain the key.
    """
    keyed_lines = ledger.withColumn("piece", _reference_key("reference"))
    written_lines = write_report(
        keyed_lines, f"{output}/lines", periods, sort_by=["piece", *LEDGER_ORDER]
    )
    index = written_lines.groupBy("period", F.col("piece").alias("reference")).agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
            for kind in (EXPENSE, FEE)
        ),
        *(sum_money(name).alias(name) for name in AMOUNTS),
    )
    return write_report(index, f"{output}/index", periods)


def read_shipment_lines(
    spark: SparkSession, output: str, period: str, reference: str | None
) -> DataFrame:
    """Read one shipment's lines for a period from the output of ``write_indexed_ledger``."""
    lines = read_report(spark, f"{output}/lines", "split ledger", [period])
    return lines.filter(F.col("piece") == _reference_key(F.lit(reference))).drop(
        "piece"
    )


def export_ledger(
    ledger: DataFrame,
    output: str,
    layout: Layout = EXPORT_COLUMNS,
    periods: Sequence[str] = (),
) -> DataFrame:
    """Write numbered CSV lines per period; ``layout`` defines the column order and headers.

    Returns the lines read back from the CSV output, with the original ledger column names.
    """
    require_columns(ledger, layout, "ledger")
    header_map = {"period": "period", "line_no": "line_no"}
    header_map |= layout if isinstance(layout, Mapping) else dict(zip(layout, layout))
    numbered = apply_group_windows(
        ledger, ["period"], [*LEDGER_ORDER, "uuid"], line_no=RowNumber()
    )
    formatted = numbered.withColumns(
        {name: format_date(name) for name, dtype in ledger.dtypes if dtype == "date"}
    )
    written_lines = write_report(
        project_layout(formatted, header_map),
        output,
        periods,
        sort_by=["line_no"],
        file_format=CSV,
    )
    return written_lines.toDF(*header_map).fillna("")


def _reference_key(reference: ColumnOrName) -> Column:
    return F.coalesce(normalized_key(reference), F.lit(NO_REFERENCE))


def agency_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agency fee lines for billed operations across all branches, with each invoice's tax UUID."""
    operations, invoices, stamps = read_tables(
        spark, data_dir, "operations", "invoices", "invoice_stamps"
    )
    fees = build_fee_lines(filter_billed_operations(operations), invoices, stamps)
    return fees.select("operation_id", "invoice_id", *BILL_COLUMNS)


def expense_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    typed_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each month's ledger of vendor bills and agency fees, sorted by shipment.

    ``typed_path`` points to the output of ``operations_typed_load``; only the selected dates are read from it.
    """
    ledger = ledger_from_tables(spark, data_dir, scope, dates, typed_path)
    output = output or new_shared_path(spark, "ledger")
    return write_report(
        ledger, output, dates.periods if dates else (), sort_by=LEDGER_ORDER
    )


def scoped_ledger_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope = CLIENT_GROUP,
    periods: Sequence[str] = CLIENT_GROUP_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Write one ledger for a client group, from the earliest selected month through the latest.

    Intermediate months are included; ``chosen_month`` flags those listed in ``periods``.
    """
    batch_label = f"{min(periods)}_{max(periods)}".replace("-", "_")
    ledger = ledger_from_tables(spark, data_dir, scope, DateRange.of_periods(*periods))
    is_selected_period = F.col("period").isin(*periods)
    extract = ledger.select(
        F.lit(batch_label).alias("batch_label"),
        is_selected_period.alias("chosen_month"),
        "*",
    )
    output = output or new_shared_path(spark, "ledger-extract")
    return write_table(
        sort_report(extract, LEDGER_ORDER), f"{output}/ledger_{batch_label}"
    )


def ledger_split_by_reference(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ledger partitioned by month and sorted by shipment, with an index of per-shipment totals."""
    ledger = ledger_from_tables(spark, data_dir, scope, dates)
    return write_indexed_ledger(
        ledger,
        output or new_shared_path(spark, "ledger-pieces"),
        dates.periods if dates else (),
    )


def ledger_sorted_export(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: Layout = EXPORT_COLUMNS,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each month's ledger as numbered CSV lines for a client's spreadsheet."""
    ledger = ledger_from_tables(spark, data_dir, scope, dates)
    return export_ledger(
        ledger,
        output or new_shared_path(spark, "ledger-export"),
        layout,
        dates.periods if dates else (),
    )
