"""DuckDB SQL equivalents of the ``spend`` plans."""

from quayside.plans.clearance_sql import OPERATION_STATUS
from quayside.plans.receivables_sql import AGED_INVOICES
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    divide_half_even,
    is_missing,
    money_sum,
    connected_components,
    parse_date,
)


def _share(amount: str) -> str:
    cents = divide_half_even(f"CAST({amount} AS DECIMAL(30, 2)) * 100", "ways")
    return f"CAST({cents} AS DECIMAL(26, 0)) * 0.01"


CLIENT_PAYMENTS = f"""
SELECT p.*, client FROM payments p LEFT JOIN (
    SELECT invoice, nullif(first({upper_trim("client")} ORDER BY operation_id), '') AS client
    FROM ({OPERATION_FACTS}) GROUP BY invoice) ON invoice = {upper_trim("p.invoice_key")}"""

SHIPMENT_LANDED_COST = f"""
WITH shipped AS (SELECT *, {upper_trim("reference")} AS shipment FROM ({OPERATION_FACTS}) WHERE NOT {is_blank("reference")}),
declarations AS (
    SELECT * FROM shipped
    QUALIFY row_number() OVER (
        PARTITION BY shipment, coalesce({upper_trim("declaration_no")}, '') ORDER BY operation_id) = 1),
declared AS (
    SELECT shipment, count(*) AS declaration_count, {money_sum("customs_value")} AS customs_value,
        {money_sum("taxes")} AS taxes
    FROM declarations GROUP BY shipment),
costs AS (
    SELECT invoice, count(DISTINCT shipment) AS ways, first(fee_subtotal ORDER BY operation_id) AS fee,
        (SELECT sum(subtotal) FROM payments WHERE {upper_trim("invoice_key")} = invoice
            AND coalesce(upper(concept), '') NOT LIKE '%IMPUESTOS AL COMERCIO EXTERIOR%') AS expense
    FROM shipped GROUP BY invoice),
shared AS (
    SELECT shipment, {money_sum(_share("expense"))} AS expenses, {money_sum(_share("fee"))} AS fees
    FROM (SELECT DISTINCT shipment, invoice FROM shipped) LEFT JOIN costs USING (invoice) GROUP BY shipment)
SELECT shipment AS reference, declaration_count, customs_value, taxes, expenses, fees,
    CAST(customs_value + taxes + expenses + fees AS DECIMAL(28, 2)) AS landed_cost
FROM declared JOIN shared USING (shipment)"""

TOP_VENDORS_BY_CLIENT = f"""
WITH totals AS (
    SELECT client, CAST(year({parse_date("expense_date")}) AS INTEGER) AS expense_year, {upper_trim("p.vendor")} AS vendor,
        count(*) AS payment_count, {money_sum("total")} AS spend
    FROM ({CLIENT_PAYMENTS}) p
    WHERE client IS NOT NULL AND expense_year IS NOT NULL AND NOT {is_missing("p.vendor")}
        AND upper(p.vendor) NOT LIKE '%TESORERIA DE LA FEDERACION%'
    GROUP BY 1, 2, 3)
SELECT client, expense_year,
    CAST(row_number() OVER (PARTITION BY client, expense_year ORDER BY spend DESC, vendor) AS INTEGER) AS rank_no,
    vendor, payment_count, spend
FROM totals QUALIFY rank_no <= 5"""

# DuckDB computes edit distance in bytes, so replace the only non-ASCII letter with a lowercase ASCII placeholder.
_ONE_EDIT_APART = """
SELECT x.spelling AS a, y.spelling AS b FROM spellings x JOIN spellings y
ON abs(length(x.spelling) - length(y.spelling)) <= 1
    AND levenshtein(replace(x.spelling, 'Ñ', 'n'), replace(y.spelling, 'Ñ', 'n')) <= 1"""

VENDOR_SPELLING_GROUPS = f"""
WITH spellings AS MATERIALIZED (
    SELECT regexp_replace(translate(upper(vendor), 'ÁÉÍÓÚ', 'AEIOU'), '[^A-ZÑ0-9]', '', 'g') AS spelling,
        count(*) AS payment_count
    FROM payments WHERE NOT {is_missing("vendor")} AND spelling <> '' GROUP BY 1)
SELECT spelling, payment_count,
    first_value(spelling) OVER (PARTITION BY component ORDER BY payment_count DESC, spelling) AS canonical,
    count(*) OVER (PARTITION BY component) AS group_size
FROM spellings JOIN ({connected_components(_ONE_EDIT_APART)}) ON node = spelling"""

CLIENT_SCORECARD = f"""
WITH clients AS (SELECT {upper_trim("client")} AS name FROM operations UNION SELECT {upper_trim("client")} FROM receivables),
shipments AS (
    SELECT {upper_trim("client")} AS name, {upper_trim("reference")} AS shipment,
        bool_and(target_status = 'ON TIME') AS on_time, bool_or(amended) AS any_amended
    FROM ({OPERATION_FACTS}) JOIN ({OPERATION_STATUS}) USING (operation_id)
    WHERE NOT {is_blank("reference")} GROUP BY 1, 2),
volumes AS (
    SELECT name, count(shipment) AS reference_count, count(*) FILTER (WHERE on_time) AS on_time_count,
        count(*) FILTER (WHERE any_amended) AS amended_count
    FROM clients LEFT JOIN shipments USING (name) WHERE name <> '' GROUP BY name)
SELECT name AS client, reference_count, on_time_count, amended_count,
    on_time_count / nullif(reference_count, 0) AS on_time_share,
    (SELECT {money_sum("total")} FROM ({CLIENT_PAYMENTS}) p WHERE p.client = name) AS vendor_spend,
    (SELECT {money_sum("r.balance")} FROM ({AGED_INVOICES}) r WHERE r.client = name) AS balance,
    (SELECT {money_sum("r.balance", "days_overdue >= 0")} FROM ({AGED_INVOICES}) r WHERE r.client = name)
        AS overdue_balance
FROM volumes"""
