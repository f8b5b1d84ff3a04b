"""DuckDB SQL equivalents of the ``reconciliation`` plans. The repair step requires the ``archive_members`` table."""

from quayside.plans.documents_sql import (
    ARCHIVE_INVOICE_FIELDS,
    DECLARATION_TABLE,
    PORTAL_INVOICE_LOAD,
)
from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.plans.terms_sql import (
    is_blank,
    upper_trim,
    is_missing,
    parse_date,
    strip_whitespace,
    trim_spaces,
    null_if_blank,
)

_IS_DOCUMENTED = (
    f"coalesce(regexp_matches({upper_trim('reference')}, '^(MNS|LT)'), false)"
)
_IS_INCOMPLETE = f"(paid_on IS NULL OR {is_missing('vendor')} OR {is_missing('goods')} OR {is_missing('invoice_no')})"

UNIFIED_LEDGER = f"""
WITH first_declarations AS (
    SELECT nullif(upper({strip_whitespace("reference")}), '') AS shipment, {parse_date("pay_date")} AS paid_on,
        nullif(description, 'S/D') AS goods
    FROM ({DECLARATION_TABLE}) QUALIFY row_number() OVER (PARTITION BY shipment ORDER BY file_name) = 1),
filled AS (
    SELECT line.* REPLACE (
        coalesce(portal.paid_on, line.paid_on, printed.paid_on) AS paid_on,
        coalesce(portal.goods, {null_if_blank("line.goods")}, printed.goods) AS goods,
        coalesce(portal.invoice_no, {null_if_blank("line.invoice_no")}) AS invoice_no,
        coalesce(portal.vendor, {null_if_blank("line.vendor")}) AS vendor), portal_id
    FROM ({EXPENSE_LEDGER}) line
    LEFT JOIN ({PORTAL_INVOICE_LOAD}) portal
        ON portal.reference = upper({strip_whitespace("line.reference")}) AND portal.amount = coalesce(line.total, 0)
    LEFT JOIN first_declarations printed ON printed.shipment = upper({strip_whitespace("line.reference")}))
SELECT * REPLACE (
    if({is_blank("declaration_no")}, paid_on, last_value(paid_on IGNORE NULLS) OVER declaration) AS paid_on,
    if({is_blank("declaration_no")}, goods, last_value(goods IGNORE NULLS) OVER declaration) AS goods)
FROM filled
WINDOW declaration AS (
    PARTITION BY period, {trim_spaces("declaration_no")}
    ORDER BY reference NULLS LAST, operation_type NULLS LAST, kind, operation_id, payment_id NULLS LAST,
        portal_id NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

REPAIRED_LEDGER = f"""
WITH lines AS MATERIALIZED (
    SELECT *, {_IS_DOCUMENTED} AND {_IS_INCOMPLETE} AS flagged, row_number() OVER () AS line_id FROM ({UNIFIED_LEDGER})),
matched AS (
    SELECT line.* EXCLUDE (line_id), archive_name, member_name,
        if({is_missing("line.vendor")}, {null_if_blank("bill.vendor")}, NULL) AS new_vendor,
        if({is_missing("line.goods")}, {null_if_blank("bill.goods")}, NULL) AS new_goods,
        if(line.paid_on IS NULL, {parse_date("bill.pay_date")}, NULL) AS new_date
    FROM lines line LEFT JOIN ({ARCHIVE_INVOICE_FIELDS}) bill ON flagged AND (
        contains(upper(member_name), {upper_trim("reference")})
        OR NOT {is_missing("uuid")} AND contains(upper(member_name), {upper_trim("uuid")})
        OR NOT {is_missing("invoice_no")} AND contains(member_name, {trim_spaces("invoice_no")}))
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY archive_name, member_no) = 1)
SELECT * EXCLUDE (new_vendor, new_goods, new_date) REPLACE (
        coalesce(new_vendor, vendor) AS vendor, coalesce(new_goods, goods) AS goods,
        coalesce(new_date, paid_on) AS paid_on),
    new_vendor IS NOT NULL OR new_goods IS NOT NULL OR new_date IS NOT NULL AS repaired
FROM matched"""

LEDGER_GAP_REPORT = f"""
SELECT period, stage, count(*) AS row_count, count(*) FILTER (WHERE paid_on IS NULL) AS no_date,
    count(*) FILTER (WHERE {is_missing("goods")}) AS no_goods, count(*) FILTER (WHERE {is_missing("vendor")}) AS no_vendor,
    count(*) FILTER (WHERE {is_missing("invoice_no")}) AS no_invoice_no,
    count(*) FILTER (WHERE {_IS_INCOMPLETE}) AS incomplete_count
FROM (SELECT *, 'base' AS stage FROM ({EXPENSE_LEDGER})
    UNION ALL BY NAME SELECT *, 'unified' AS stage FROM ({UNIFIED_LEDGER})
    UNION ALL BY NAME SELECT *, 'repaired' AS stage FROM ({REPAIRED_LEDGER}))
WHERE {_IS_DOCUMENTED} GROUP BY period, stage"""
