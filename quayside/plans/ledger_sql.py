"""DuckDB SQL equivalents of the ``ledger`` plans."""

from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    money_sum,
    period,
    parse_date,
)

AGENCY_FEE_LINES = f"""
SELECT operation_id, header.invoice_id, invoiced_on AS billed_on, invoice_number AS invoice_no,
    'AGENCIA ADUANAL' AS vendor, 'HONORARIOS DE AGENCIA' AS concept, uuid, fee_subtotal AS subtotal, fee_vat AS vat,
    CAST(0 AS DECIMAL(18, 2)) AS withholding, coalesce(fee_total, fee_balance) AS total
FROM ({OPERATION_FACTS})
LEFT JOIN invoices header ON concat({upper_trim("prefix")}, folio) = invoice
LEFT JOIN invoice_stamps stamp ON stamp.invoice_id = header.invoice_id
WHERE invoiced_on IS NOT NULL"""

EXPENSE_LEDGER = f"""
WITH billed AS (SELECT * FROM ({OPERATION_FACTS}) WHERE invoiced_on IS NOT NULL AND branch ILIKE '%CORRESPONSALIAS%'),
bills AS (
    SELECT 'expense' AS kind, operation_id, payment_id, {parse_date("expense_date")} AS billed_on, invoice_no,
        vendor, concept, uuid, subtotal, p.vat, withholding, total
    FROM billed JOIN payments p ON {upper_trim("p.invoice_key")} = invoice
    WHERE vendor NOT ILIKE '%TESORERIA DE LA FEDERACION%' AND concept NOT ILIKE '%RECTIFICACION DE PEDIMENTO%'
        AND concept NOT ILIKE '%SERVICIOS CORRESPONSALES%'
        AND NOT (concept ILIKE '%IMPUESTOS AL COMERCIO EXTERIOR%'
            AND regexp_matches(coalesce(reference, ''), '(?i)^(MNS|LT)'))
    UNION ALL
    SELECT 'fee', operation_id, NULL, * EXCLUDE (operation_id, invoice_id) FROM ({AGENCY_FEE_LINES}))
SELECT {period("invoiced_on")} AS period, kind, operation_id, payment_id, operation_type, importer,
    declared_on AS paid_on, customs_office, reference, declaration_no, goods, declaration_code, billed_on, invoice_no,
    vendor, concept, uuid, subtotal, bills.vat, withholding, total
FROM billed JOIN bills USING (operation_id)"""

SCOPED_LEDGER_EXTRACT = f"""
SELECT '2025_03_2026_08' AS batch_label, period IN ('2025-03', '2025-09', '2026-02', '2026-08') AS chosen_month, *
FROM ({EXPENSE_LEDGER})
WHERE period BETWEEN '2025-03' AND '2026-08' AND operation_id IN (
    SELECT operation_id FROM operations WHERE {upper_trim("client")} IN ('BRUNDEX SA', 'ORZIVA SA')
        OR {upper_trim("client")} LIKE '%QUELVAR%' AND {upper_trim("business_unit")} LIKE 'GENERAL%')"""

LEDGER_SPLIT_BY_REFERENCE = f"""
SELECT period, if({is_blank("reference")}, 'SIN REFERENCIA', {upper_trim("reference")}) AS reference,
    count(*) FILTER (WHERE kind = 'expense') AS expense_rows, count(*) FILTER (WHERE kind = 'fee') AS fee_rows,
    {money_sum("subtotal")} AS subtotal, {money_sum("vat")} AS vat, {money_sum("withholding")} AS withholding,
    {money_sum("total")} AS total
FROM ({EXPENSE_LEDGER}) GROUP BY 1, 2"""

LEDGER_SORTED_EXPORT = f"""
WITH numbered AS (
    SELECT * REPLACE (strftime(paid_on, '%d/%m/%Y') AS paid_on, strftime(billed_on, '%d/%m/%Y') AS billed_on),
        row_number() OVER (PARTITION BY period ORDER BY reference NULLS LAST, operation_type NULLS LAST, kind,
            operation_id, payment_id NULLS LAST, uuid NULLS LAST) AS line_no
    FROM ({EXPENSE_LEDGER}))
SELECT period, line_no,
    coalesce(COLUMNS(* EXCLUDE (period, line_no, kind, operation_id, payment_id, subtotal, vat, withholding, total)),
        ''),
    subtotal, vat, withholding, total
FROM numbered"""
