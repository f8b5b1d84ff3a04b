"""DuckDB SQL equivalents of the ``deliveries`` plans."""

from quayside.plans.layout_sql import CONTAINER_REPORT, CUSTOMS_LAYOUT_REPORT
from quayside.plans.operation_reports_sql import OPERATION_TIMES_REPORT
from quayside.plans.receivables_sql import ACCOUNT_STATEMENT, ACCOUNT_STATEMENT_SUMMARY
from quayside.plans.terms_sql import upper_trim

_DAY_FIRST_FORMAT = "'%d/%m/%Y'"


def _cells_sql(excluded_columns: str) -> str:
    return f"list_value(UNPACK(coalesce(CAST(COLUMNS(* EXCLUDE ({excluded_columns})) AS VARCHAR), '')))"


def _headings_sql(table: str, excluded_columns: str) -> str:
    describe_sql = f"DESCRIBE SELECT * EXCLUDE ({excluded_columns}) FROM {table}"
    return f"(SELECT list(upper(replace(column_name, '_', ' '))) FROM ({describe_sql}))"


def _report_lines_sql(
    table: str,
    report: str,
    period: str,
    order_by: str,
    hidden_columns: str,
    sheets_sql: str,
) -> str:
    excluded_columns = f"operation_id, period, paid_on, {hidden_columns}".rstrip(", ")
    return f"""
SELECT report, period, CAST(0 AS BIGINT) AS line_no, [' Día de pago.'] || {_headings_sql(table, excluded_columns)} AS cells
FROM ({sheets_sql})
UNION ALL
SELECT {report}, {period}, row_number() OVER (PARTITION BY {report}, {period} ORDER BY {order_by}),
    [strftime(paid_on, {_DAY_FIRST_FORMAT})] || {_cells_sql(excluded_columns)}
FROM {table}"""


_HIDDEN_COLUMNS = "receivable_id, client, business_line, day"
CLIENT_STATEMENT_DELIVERY = f"""
WITH totals AS MATERIALIZED ({ACCOUNT_STATEMENT_SUMMARY}),
invoices AS (
    SELECT * REPLACE (strftime(invoiced_on, {_DAY_FIRST_FORMAT}) AS invoiced_on, strftime(due_on, {_DAY_FIRST_FORMAT}) AS due_on),
        invoiced_on AS day
    FROM ({ACCOUNT_STATEMENT})),
unbilled AS (
    SELECT {upper_trim("client")} AS client FROM operations UNION SELECT {upper_trim("client")} FROM receivables
    UNION SELECT 'CLIENTE NUEVO SA' EXCEPT SELECT client FROM totals)
SELECT client, business_line AS sheet, CAST(0 AS BIGINT) AS line_no,
    [client, '31/08/2026', CAST(credit_days AS VARCHAR)]
        || {_cells_sql("client, business_line, invoice_count, credit_days")} AS cells
FROM totals
UNION ALL SELECT client, business_line, 1, {_headings_sql("invoices", _HIDDEN_COLUMNS)} FROM totals
UNION ALL
SELECT client, business_line,
    1 + row_number() OVER (PARTITION BY client, business_line ORDER BY day NULLS LAST, receivable_id),
    {_cells_sql(_HIDDEN_COLUMNS)}
FROM invoices
UNION ALL
SELECT client, 'MENSAJE', notice.*
FROM unbilled, (VALUES (0, ['N/A', '31/08/2026', '0']), (1, ['MENSAJE']), (2, ['SIN INFORMACIÓN'])) notice
WHERE client <> ''"""

_ORDER_BY_BRANCH = "branch NULLS FIRST, operation_id"
_REPORT_PERIODS_TEMPLATE = (
    "SELECT DISTINCT report, period FROM layout, (VALUES {}) reports(report)"
)
_IMPORT_EXPORT_PERIODS = _REPORT_PERIODS_TEMPLATE.format("('import'), ('export')")
_TIMES_REPORT_PERIOD = "SELECT 'times' AS report, 'ALL' AS period"
CUSTOMS_REPORTS_DELIVERY = f"""
WITH layout AS MATERIALIZED ({CUSTOMS_LAYOUT_REPORT}),
lists AS (SELECT c.*, branch FROM ({CONTAINER_REPORT}) c JOIN operations USING (operation_id)),
times AS ({OPERATION_TIMES_REPORT})
{_report_lines_sql("layout", "'layout'", "period", _ORDER_BY_BRANCH, "", _REPORT_PERIODS_TEMPLATE.format("('layout')"))}
UNION ALL
{_report_lines_sql("lists", "direction", "period", _ORDER_BY_BRANCH, "direction, branch", _IMPORT_EXPORT_PERIODS)}
UNION ALL
{_report_lines_sql("times", "'times'", "'ALL'", "period, operation_id, catalog_class", "", _TIMES_REPORT_PERIOD)}"""
