"""Spreadsheet exports for clients: account statements and customs reports with configurable column headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import normalized_key
from quayside.operators.columns import Layout, require_columns, union_by_name
from quayside.operators.filters import ClientScope, DateRange
from quayside.operators.ordering import sort_key
from quayside.plans import receivables
from quayside.plans.defaults import CUT_OFF, NEW_CLIENTS, PAID_ON_HEADING
from quayside.plans.layout import (
    CONTAINER_COLUMNS,
    DIRECTIONS,
    LAYOUT_COLUMNS,
    LAYOUT_ORDER,
    build_container_lists,
    build_customs_layout,
)
from quayside.plans.operation_reports import (
    GOODS_TABLES,
    TIMES_COLUMNS,
    TIMES_ORDER,
    build_operation_times,
)
from quayside.session import run_concurrently
from quayside.sources.bundles import MonthlyBundles
from quayside.sources.sheets import (
    SHEET_WRITE_OPTIONS,
    SHEET_READ_OPTIONS,
    prepare_lines_for_write,
    to_cells,
    resolve_headers,
    with_line_positions,
    number_lines,
    default_headers,
    write_sheets,
)
from quayside.sources.tables import literal_table, read_table, read_tables
from quayside.workspace import new_shared_path, stage_table

STATEMENT_LAYOUT = receivables.STATEMENT_COLUMNS[
    receivables.STATEMENT_COLUMNS.index("invoice_no") :
]
STATEMENT_TOTALS = (
    "total_balance",
    "overdue_balance",
    "current_balance",
    "overdue_pct",
    "current_pct",
)
# Sheet name and message for clients with no invoices.
NOTICE_SHEET = "MENSAJE"
NO_INVOICES = "SIN INFORMACIÓN"
LAYOUT = "layout"
TIMES = "times"
ALL_PERIODS = "ALL"


def _build_default_layout(columns: Sequence[str]) -> dict[str, str]:
    visible_columns = (
        name
        for name in columns
        if name not in ("operation_id", "period", "direction", "paid_on")
    )
    return {"paid_on": PAID_ON_HEADING, **default_headers(visible_columns)}


CUSTOMS_LAYOUTS = {
    LAYOUT: _build_default_layout(LAYOUT_COLUMNS),
    **dict.fromkeys(DIRECTIONS, _build_default_layout(CONTAINER_COLUMNS)),
    TIMES: _build_default_layout(TIMES_COLUMNS),
}


def build_statement_lines(
    rows: DataFrame, clients: DataFrame, as_of: date, headers: Mapping[str, str]
) -> DataFrame:
    """Build the ``cells`` for each ``client`` and ``sheet``: a summary line, column headers, then invoices.

    Sort the result by ``part`` and ``place`` to get that order. ``rows`` is the output of
    ``build_statement_rows``. Any of ``clients`` with no rows gets a notice sheet instead.
    """
    sheet = F.col("business_line").alias("sheet")
    totals = stage_table(
        receivables.compute_portfolio_totals(rows).withColumn("as_of", F.lit(as_of)),
        "statement-totals",
    )
    summary_cells = to_cells(
        totals, ["client", "as_of", "credit_days", *STATEMENT_TOTALS]
    )
    header_lines = F.array(summary_cells, F.lit(list(headers.values())))
    notice_lines = F.lit(
        [
            [receivables.NO_CLIENT, f"{as_of:%d/%m/%Y}", "0"],
            [NOTICE_SHEET],
            [NO_INVOICES],
        ]
    )
    unbilled_clients = clients.join(totals, "client", "anti").withColumn(
        "sheet", F.lit(NOTICE_SHEET)
    )
    sort_col = sort_key(receivables.STATEMENT_ORDER).alias("place")
    invoices = rows.select("client", sheet, sort_col, to_cells(rows, headers))
    return union_by_name(
        [
            totals.select(
                "client", sheet, F.posexplode(header_lines).alias("part", "cells")
            ),
            invoices.withColumn("part", F.lit(2)),
            unbilled_clients.select(
                "client", "sheet", F.posexplode(notice_lines).alias("part", "cells")
            ),
        ]
    )


def build_report_lines(
    rows: DataFrame,
    headers: Mapping[str, str],
    order_by: Sequence[str],
    periods: DataFrame | None = None,
) -> DataFrame:
    """Build the ``cells`` for each ``period``. Sorting by ``place`` puts the header line before the data rows.

    Each of ``periods`` gets a header line even if it has no rows. Without ``periods``, all rows go in one sheet.
    """
    period = F.lit(ALL_PERIODS).alias("period") if periods is None else F.col("period")
    sheets = (rows.sparkSession.range(1) if periods is None else periods).select(period)
    data_lines = rows.select(
        period, F.struct(*order_by).alias("place"), to_cells(rows, headers)
    )
    return union_by_name(
        [sheets.withColumn("cells", F.lit(list(headers.values()))), data_lines]
    )


def client_statement_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    clients: Sequence[str] = (),
    as_of: date = CUT_OFF,
    layout: Layout = STATEMENT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Write one statement sheet per client and business line, and return the lines read back from the output.

    ``clients`` defaults to every client in operations and receivables, plus newly signed clients. ``layout``
    columns missing from the statement are skipped. A rerun overwrites only the sheets of the clients it covers.
    """
    output = output or new_shared_path(spark, "client-statements")
    rows = receivables.build_statement_rows(
        receivables.read_statement_invoices(spark, data_dir, clients, as_of)
    )
    listed_clients = literal_table(
        spark, "client string", [(name,) for name in clients or NEW_CLIENTS]
    )
    source_tables = (
        []
        if clients
        else [
            read_table(spark, data_dir, name, ["client"])
            for name in ("operations", "receivables")
        ]
    )
    recipients = union_by_name(
        table.select(normalized_key("client").alias("client"))
        for table in (listed_clients, *source_tables)
    )

    headers = {
        name: header
        for name, header in resolve_headers(layout).items()
        if name in rows.columns
    }
    lines = build_statement_lines(rows, recipients.dropna().distinct(), as_of, headers)
    width = max(len(headers), 3 + len(STATEMENT_TOTALS))
    return write_sheets(lines, output, ["client", "sheet"], ["part", "place"], width)


def customs_reports_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    layouts: Mapping[str, Layout] = CUSTOMS_LAYOUTS,
    output: str | None = None,
) -> DataFrame:
    """Write sorted sheets for the monthly customs layout and container lists, and for operation times across months.

    ``layouts`` sets the columns and headers for any of ``layout``, ``import``, ``export`` and ``times``.
    Returns the lines read back from the output. A rerun replaces only the bundles of the months it covers,
    each one atomically.
    """
    output = output or new_shared_path(spark, "customs-reports")
    headers = {
        report: resolve_headers(layouts.get(report, default))
        for report, default in CUSTOMS_LAYOUTS.items()
    }
    operations, entries, *label_tables = read_tables(
        spark, data_dir, "operations", *GOODS_TABLES
    )
    times = build_operation_times(
        operations, entries, *label_tables, scope, dates
    ).select(*TIMES_COLUMNS)
    layout = build_customs_layout(operations, entries, scope, dates)
    for report, rows in {
        LAYOUT: layout,
        **build_container_lists(layout),
        TIMES: times,
    }.items():
        require_columns(rows, headers[report], f"the {report} report")

    def add_report(
        report: str,
        rows: DataFrame,
        order_by: Sequence[str],
        periods: DataFrame | None = None,
    ) -> None:
        lines = build_report_lines(rows, headers[report], order_by, periods)
        bundles.add_arranged(
            [report],
            prepare_lines_for_write(lines, ["period"], ["place"], len(headers[report])),
        )

    bundles = MonthlyBundles(spark, output, file_format=SHEET_WRITE_OPTIONS)
    layout = stage_table(layout, "customs-layout")
    requested_periods = literal_table(
        spark,
        "period string",
        [(period,) for period in (dates.periods if dates else ())],
    )
    periods = layout.select("period").union(requested_periods).distinct()
    monthly_reports = {LAYOUT: layout, **build_container_lists(layout, "branch")}
    write_tasks = (
        partial(add_report, report, rows, LAYOUT_ORDER, periods)
        for report, rows in monthly_reports.items()
    )
    run_concurrently(*write_tasks, partial(add_report, TIMES, times, TIMES_ORDER))
    published = bundles.publish(SHEET_READ_OPTIONS).items()
    lines = (
        with_line_positions(sheets, ["period"]).withColumn("report", F.lit(report))
        for report, sheets in published
    )
    return number_lines(union_by_name(lines), ["report", "period"])
