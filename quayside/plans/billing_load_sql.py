"""DuckDB SQL equivalent of ``billing_load``."""

from quayside.plans.terms_sql import OPERATION_FACTS, upper_trim, money_sum, period

CHECKED_BILLING_LOAD = f"""
WITH billed AS (SELECT invoice, {period("invoiced_on")} AS period, fee_total FROM ({OPERATION_FACTS})),
firsts AS (SELECT invoice, min(period) AS period FROM billed GROUP BY 1),
headers AS (
    FROM (SELECT invoice_id, concat({upper_trim("prefix")}, folio) AS invoice FROM invoices)
    LEFT JOIN firsts USING (invoice)),
bills AS (FROM (SELECT total, {upper_trim("invoice_key")} AS invoice FROM payments) LEFT JOIN firsts USING (invoice)),
judged AS (
    SELECT 'operations' AS source, 'not_billed' AS fault, period, fee_total AS amount FROM billed
    UNION ALL SELECT 'payments', if(invoice <> '', 'no_operation', 'no_key'), period, total FROM bills
    UNION ALL SELECT 'invoices', if(invoice <> '', 'no_operation', 'no_key'), period, 0 FROM headers
    UNION ALL SELECT 'invoice_stamps', 'no_invoice', period, 0 FROM invoice_stamps LEFT JOIN headers USING (invoice_id))
SELECT source, if(period IS NULL, fault, 'stored') AS outcome, coalesce(period, 'NONE') AS period,
    count(*) AS row_count, {money_sum("amount")} AS amount
FROM judged GROUP BY 1, 2, 3"""
