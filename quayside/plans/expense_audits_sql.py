"""DuckDB SQL equivalents of the ``expense_audits`` plans."""

from quayside.plans.documents_sql import DECLARATION_TABLE, PORTAL_INVOICE_LOAD
from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    days,
    upper_trim,
    is_missing,
    money_sum,
    parse_date,
    strip_whitespace,
    trim_spaces,
)

PORTAL_MATCH_AUDIT = f"""
WITH ledger AS (
    SELECT upper({strip_whitespace("line.reference")}) AS reference, coalesce(total, 0) AS amount, count(*) AS lines
    FROM ({EXPENSE_LEDGER}) line
    WHERE kind = 'expense' AND upper({strip_whitespace("line.reference")}) LIKE 'MNS%' GROUP BY 1, 2),
portal AS (
    SELECT reference, amount, count(*) AS bills FROM ({PORTAL_INVOICE_LOAD})
    WHERE accepted AND reference IS NOT NULL GROUP BY 1, 2)
SELECT reference, amount, coalesce(lines, 0) AS ledger_rows, coalesce(bills, 0) AS portal_rows,
    CASE WHEN bills IS NULL THEN 'ledger_only' WHEN lines IS NULL THEN 'portal_only' WHEN bills = 1 THEN 'matched'
        ELSE 'ambiguous' END AS verdict,
    if(verdict = 'ambiguous', lines * (bills - 1), 0) AS extra_rows
FROM ledger FULL JOIN portal USING (reference, amount)"""

DECLARATION_CROSSCHECK = rf"""
WITH gaps AS (
    SELECT file_name, d.reference, operation_id,
        CAST(CASE WHEN regexp_full_match(replace(amount_paid, ',', ''), '\d{{1,16}}(\.\d\d?)?')
            THEN TRY_CAST(replace(amount_paid, ',', '') AS DECIMAL(28, 2)) - taxes END AS DECIMAL(28, 2)) AS amount_gap,
        {days("paid_on", parse_date("d.pay_date"))} AS day_gap
    FROM ({DECLARATION_TABLE}) d LEFT JOIN ({OPERATION_FACTS}) o
        ON replace({upper_trim("o.reference")}, '/', '') = d.reference AND d.declaration_no <> 'S/D'
        AND right({trim_spaces("o.declaration_no")}, 7) = right(d.declaration_no, 7)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY operation_id) = 1)
SELECT *, CASE WHEN operation_id IS NULL THEN 'no_operation' WHEN amount_gap <> 0 OR day_gap <> 0 THEN 'differs'
    WHEN amount_gap IS NULL OR day_gap IS NULL THEN 'incomplete' ELSE 'agrees' END AS verdict
FROM gaps"""

MISSING_DOCUMENTS = f"""
WITH declarations AS MATERIALIZED ({DECLARATION_TABLE}),
shipments AS (
    SELECT {upper_trim("reference")} AS shipment, min(invoiced_on) AS first_invoiced_on, count(*) AS operation_count
    FROM ({OPERATION_FACTS}) WHERE invoiced_on IS NOT NULL GROUP BY 1),
judged AS (
    SELECT *, CASE
        WHEN shipment LIKE 'LT%' AND NOT EXISTS (FROM declarations WHERE reference = shipment) THEN 'no_document'
        WHEN shipment LIKE 'LT%'
            AND NOT EXISTS (FROM declarations WHERE reference = shipment AND declaration_no <> 'S/D')
            THEN 'unreadable_document'
        WHEN shipment LIKE 'MNS%' AND NOT EXISTS (FROM portal_invoices WHERE upper({strip_whitespace("reference")}) = shipment)
            THEN 'no_portal_row' END AS problem
    FROM shipments)
SELECT shipment AS reference, problem, first_invoiced_on, operation_count FROM judged WHERE problem IS NOT NULL"""

INVOICE_EXPENSE_RECONCILIATION = f"""
WITH paid AS (
    SELECT {upper_trim("invoice_key")} AS invoice, count(*) AS bills, {money_sum("total")} AS spent
    FROM payments WHERE NOT {is_blank("invoice_key")} GROUP BY 1),
billed AS (
    SELECT {upper_trim("invoice_no")} AS invoice, count(*) AS entries, last(third_party ORDER BY receivable_id) AS passed_on
    FROM receivables WHERE {upper_trim("status")} = 'FACTURADA' AND NOT {is_blank("invoice_no")} GROUP BY 1)
SELECT invoice AS invoice_key, coalesce(bills, 0) AS payment_count, coalesce(spent, 0) AS paid_total,
    coalesce(entries, 0) AS receivable_count, CAST(coalesce(passed_on, 0) AS DECIMAL(28, 2)) AS billed_total,
    CAST(billed_total - paid_total AS DECIMAL(28, 2)) AS difference,
    CASE WHEN receivable_count = 0 THEN 'not_billed' WHEN difference = 0 THEN 'balanced'
        WHEN difference > 0 THEN 'overbilled' ELSE 'underbilled' END AS verdict
FROM paid FULL JOIN billed USING (invoice)"""

DUPLICATE_EXPENSES = f"""
SELECT payment_id, {upper_trim("p.uuid")} AS uuid, min(payment_id) OVER bill AS first_payment_id,
    count(*) OVER bill AS copies, total,
    coalesce(nullif({upper_trim("invoice_key")}, '') = first_value({upper_trim("invoice_key")}) OVER bill, false)
        AS same_invoice,
    total IS NOT DISTINCT FROM first_value(total) OVER bill AS same_total
FROM payments p WHERE NOT {is_missing("p.uuid")}
WINDOW bill AS (
    PARTITION BY {upper_trim("p.uuid")} ORDER BY payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY payment_id > first_payment_id"""

EXPENSE_OUTLIERS = f"""
WITH bills AS (
    SELECT payment_id, {upper_trim("p.concept")} AS concept, vendor, subtotal
    FROM payments p WHERE NOT {is_blank("p.concept")} AND subtotal > 0),
prices AS (SELECT concept, count(*) AS n, list(subtotal ORDER BY subtotal) AS ordered FROM bills GROUP BY concept),
limits AS (
    SELECT concept, n AS group_size, ordered[(n + 3) // 4] AS q1, ordered[(3 * n + 3) // 4] AS q3,
        CAST(4 * CAST(q3 AS DECIMAL(28, 2)) - 3 * CAST(q1 AS DECIMAL(28, 2)) AS DECIMAL(28, 2)) AS upper_limit
    FROM prices WHERE n >= 20)
SELECT * FROM bills JOIN limits USING (concept) WHERE subtotal > upper_limit"""
