"""DuckDB reference queries for ``activity``, including exact baselines for its approximate results."""

from quayside.plans.clearance_sql import CLEARANCE_LEAD_TIMES, OPERATION_STATUS
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    is_missing,
    money_sum,
    connected_components,
    trim_spaces,
)

ENTRY_TO_PAYMENT_SUMMARY = f"""
WITH grouped AS (
    SELECT period, branch_type, count(*) AS operation_count, count(DISTINCT reference) AS reference_count,
        count(entry_to_payment) AS n, avg(entry_to_payment) AS mean_days,
        list(entry_to_payment ORDER BY entry_to_payment) FILTER (WHERE entry_to_payment IS NOT NULL) AS ordered,
        count(*) FILTER (WHERE entry_to_payment > 15) AS slow_count
    FROM ({OPERATION_FACTS}) JOIN ({OPERATION_STATUS}) USING (operation_id)
    JOIN ({CLEARANCE_LEAD_TIMES}) USING (operation_id)
    WHERE paid_on IS NOT NULL GROUP BY 1, 2)
SELECT period, branch_type, operation_count, reference_count, n AS measured_count, mean_days,
    ordered[(n + 1) // 2] AS median_days, ordered[(9 * n + 9) // 10] AS p90_days, slow_count
FROM grouped"""

DUTY_FUNDING_SUMMARY = f"""
WITH kept AS (
    SELECT * FROM ({OPERATION_FACTS}) WHERE paid_on IS NOT NULL AND NOT {is_blank("client")}
    QUALIFY {is_blank("declaration_no")}
        OR row_number() OVER (PARTITION BY {upper_trim("declaration_no")} ORDER BY operation_id) = 1),
monthly AS (
    SELECT {upper_trim("client")} AS client, period, count(*) AS declaration_count,
        count(*) FILTER (WHERE amended) AS amended_count, {money_sum("kept.taxes")} AS taxes,
        {money_sum("kept.taxes", "kept.taxes BETWEEN 1 AND 24999")} AS financed_taxes,
        {money_sum("kept.taxes", "kept.taxes >= 25000")} AS direct_taxes
    FROM kept GROUP BY 1, 2)
SELECT *, CAST(sum(taxes) OVER (PARTITION BY client, left(period, 4) ORDER BY period) AS DECIMAL(28, 2)) AS year_to_date
FROM monthly"""

REPEATED_DECLARATIONS = f"""
SELECT {upper_trim("o.declaration_no")} AS declaration_no, min(operation_id) AS first_operation_id, count(*) AS copies,
    count(DISTINCT taxes) = 1 AS same_taxes,
    CAST(list_sum(list(taxes ORDER BY operation_id)[2:]) AS DECIMAL(28, 2)) AS overstated_taxes
FROM ({OPERATION_FACTS}) o WHERE NOT {is_missing("o.declaration_no")} GROUP BY 1 HAVING count(*) > 1"""

_IS_OPEN = "entered_on <= day AND (crossing_date IS NULL OR crossing_date > day)"

OPEN_SHIPMENTS_DAILY = f"""
SELECT {upper_trim("branch")} AS branch, day,
    count(*) FILTER (WHERE entered_on = day) AS entered_count,
    count(*) FILTER (WHERE crossing_date = day) AS crossed_count,
    count(*) FILTER (WHERE {_IS_OPEN}) AS open_count,
    {money_sum("customs_value", _IS_OPEN)} AS open_value
FROM ({OPERATION_FACTS}),
    (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-08-31', INTERVAL 1 DAY)) AS DATE) AS day)
WHERE NOT {is_blank("branch")} AND entered_on IS NOT NULL AND (crossing_date IS NULL OR crossing_date >= entered_on)
GROUP BY 1, 2"""

TARIFF_CODE_USAGE = f"""
WITH pieces AS (SELECT operation_id, unnest(string_split(tariff_codes, ',')) AS piece FROM operations),
codes AS (SELECT DISTINCT operation_id, {trim_spaces("piece")} AS tariff_code FROM pieces WHERE NOT {is_blank("piece")}),
uses AS (
    SELECT CAST(year(paid_on) AS INTEGER) AS paid_year, tariff_code, nullif({upper_trim("client")}, '') AS client,
        nullif({upper_trim("origin_country")}, '') AS origin,
        if(count(*) OVER (PARTITION BY operation_id) = 1, duty_rate, NULL) AS rate
    FROM ({OPERATION_FACTS}) JOIN codes USING (operation_id) WHERE paid_on IS NOT NULL),
counted AS (SELECT *, count(origin) OVER (PARTITION BY paid_year, tariff_code, origin) AS origin_uses FROM uses)
SELECT paid_year, tariff_code, count(*) AS operation_count, count(DISTINCT client) AS client_count,
    first(origin ORDER BY origin_uses DESC, origin) AS top_origin, min(rate) AS min_rate, max(rate) AS max_rate
FROM counted GROUP BY 1, 2"""

_LINKED_OPERATIONS = """
SELECT x.operation_id AS a, y.operation_id AS b FROM keyed x JOIN keyed y
ON x.operation_id = y.operation_id OR x.shipment = y.shipment OR x.invoice = y.invoice OR x.waybill = y.waybill"""

LINKED_SHIPMENT_GROUPS = f"""
WITH keyed AS MATERIALIZED (
    SELECT operation_id, invoice, if({is_missing("reference")}, NULL, {upper_trim("reference")}) AS shipment,
        if({is_missing("master_waybill")}, NULL, {upper_trim("master_waybill")}) AS waybill
    FROM ({OPERATION_FACTS}))
SELECT operation_id, component AS group_id, count(*) OVER members AS group_size,
    count(DISTINCT shipment) OVER members AS reference_count
FROM keyed JOIN ({connected_components(_LINKED_OPERATIONS)}) ON node = operation_id
WINDOW members AS (PARTITION BY component)"""

EXACT_REFERENCE_VOLUMES = f"""
WITH keyed AS (
    SELECT {upper_trim("client")} AS name, period AS month, {upper_trim("reference")} AS shipment FROM ({OPERATION_FACTS})
    WHERE paid_on IS NOT NULL AND NOT {is_blank("client")} AND NOT {is_blank("reference")})
SELECT ['client_period', 'client', 'period', 'total'][grouping(name, month) + 1] AS level,
    coalesce(name, 'ALL') AS client, coalesce(month, 'ALL') AS period,
    count(*) AS operation_count, count(DISTINCT shipment) AS reference_count
FROM keyed GROUP BY CUBE (name, month)"""

ORDERED_LEAD_TIMES = f"""
SELECT metric, branch_type, list(days ORDER BY days) AS days
FROM (UNPIVOT ({CLEARANCE_LEAD_TIMES}) ON COLUMNS(* EXCLUDE (operation_id)) INTO NAME metric VALUE days)
JOIN ({OPERATION_STATUS}) USING (operation_id)
WHERE days >= 0 GROUP BY 1, 2"""
