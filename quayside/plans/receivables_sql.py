"""DuckDB SQL equivalents of the ``receivables`` plans."""

from quayside.plans.terms_sql import (
    CUTOFF_DATE,
    OPERATION_FACTS,
    is_blank,
    days,
    first_matching_rule,
    upper_trim,
    divide_half_even,
    money_sum,
    parse_date,
    count_weekdays,
)

AGED_INVOICES = f"""
SELECT * REPLACE ({upper_trim("client")} AS client), {parse_date("invoice_date")} AS invoiced_on,
    invoiced_on + coalesce(credit_days, 0) AS due_on, {days("due_on", CUTOFF_DATE)} AS days_overdue,
    CASE WHEN days_overdue >= 0 THEN 'VENCIDO' WHEN days_overdue < 0 THEN 'CORRIENTE' ELSE 'SIN FECHA' END
        AS aging_status
FROM receivables WHERE {upper_trim("status")} = 'FACTURADA' AND NOT {is_blank("client")}"""

_STATEMENT_INVOICES = f"""
SELECT *, coalesce({first_matching_rule("business_line", "aged")}, 'Sin Ubicación') AS business_line
FROM ({AGED_INVOICES}) aged"""

ACCOUNT_STATEMENT = f"""
SELECT receivable_id, client, business_line, invoice_no, invoiced_on, reference, declaration_no, goods, order_no, notes,
    operation_type, third_party, fees, extras, vat, settlement, total, balance, due_on, days_overdue, aging_status,
    CASE WHEN aging_status = 'VENCIDO' THEN 'overdue' WHEN days_overdue BETWEEN -6 AND -1 THEN 'due_soon' END AS alert,
    if(aging_status = 'CORRIENTE', 0, days_overdue) AS shown_days,
    CAST(if(balance IS NULL, NULL, sum(balance) OVER (
        PARTITION BY client, business_line ORDER BY invoiced_on NULLS LAST, receivable_id)) AS DECIMAL(28, 2))
        AS running_balance,
    uuid
FROM ({_STATEMENT_INVOICES})"""

ACCOUNT_STATEMENT_SUMMARY = f"""
WITH statement AS MATERIALIZED ({_STATEMENT_INVOICES}),
totals AS (
    SELECT client, business_line, count(*) AS invoice_count, {money_sum("balance")} AS total_balance,
        {money_sum("balance", "aging_status = 'VENCIDO'")} AS overdue_balance,
        {money_sum("balance", "aging_status = 'CORRIENTE'")} AS current_balance
    FROM statement GROUP BY 1, 2)
SELECT *,
    coalesce({divide_half_even("overdue_balance * 10000", "total_balance * 100")}, 0) AS overdue_pct,
    coalesce({divide_half_even("current_balance * 10000", "total_balance * 100")}, 0) AS current_pct,
    coalesce((SELECT credit_days FROM statement WHERE statement.client = totals.client AND credit_days IS NOT NULL
        ORDER BY invoiced_on NULLS LAST, receivable_id LIMIT 1), 0) AS credit_days
FROM totals"""

BILLABLE_INVOICES = f"""
WITH dated AS (
    SELECT {upper_trim("client")} AS client, {upper_trim("status")} AS status,
        CAST(coalesce(year({parse_date("invoice_date")}), 0) AS INTEGER) AS invoice_year, total, balance
    FROM receivables)
SELECT client, status, invoice_year, count(*) AS invoice_count, {money_sum("total")} AS total,
    {money_sum("balance")} AS balance
FROM dated
WHERE client <> '' AND (status = 'FACTURADA' OR status = 'PROFORMA' AND invoice_year IN (2025, 2026))
GROUP BY 1, 2, 3"""

RECEIVABLES_AGING_BUCKETS = f"""
SELECT client, count(*) AS open_count, {money_sum("balance")} AS total_balance,
    {money_sum("balance", "days_overdue < 0")} AS not_due,
    {money_sum("balance", "days_overdue BETWEEN 0 AND 30")} AS days_0_30,
    {money_sum("balance", "days_overdue BETWEEN 31 AND 60")} AS days_31_60,
    {money_sum("balance", "days_overdue BETWEEN 61 AND 90")} AS days_61_90,
    {money_sum("balance", "days_overdue > 90")} AS days_over_90,
    {money_sum("balance", "days_overdue IS NULL")} AS undated,
    max(days_overdue) FILTER (WHERE balance > 0) AS max_days_overdue
FROM ({AGED_INVOICES}) WHERE balance <> 0 GROUP BY client"""

UNBILLED_DELIVERIES = f"""
WITH shipments AS (
    SELECT {upper_trim("reference")} AS shipment, first({upper_trim("client")} ORDER BY operation_id) AS client,
        max(delivered_on) FILTER (WHERE delivered_on <= {CUTOFF_DATE}) AS last_delivery,
        coalesce(bool_or(received_on <= {CUTOFF_DATE}), false) AS at_billing
    FROM ({OPERATION_FACTS}) WHERE NOT {is_blank("reference")}
    GROUP BY 1 HAVING last_delivery IS NOT NULL AND NOT coalesce(bool_or(invoiced_on <= {CUTOFF_DATE}), false))
SELECT shipment AS reference, client, last_delivery AS delivered_on,
    {count_weekdays("(last_delivery + 1)", CUTOFF_DATE)} AS waiting_days, at_billing
FROM shipments
WHERE NOT EXISTS (
    SELECT 1 FROM receivables r WHERE {upper_trim("r.reference")} = shipment AND {upper_trim("r.status")} = 'FACTURADA'
        AND {parse_date("r.invoice_date")} <= {CUTOFF_DATE})"""
