"""DuckDB reference queries for ``balances``."""

from quayside.plans.receivables_sql import AGED_INVOICES
from quayside.plans.terms_sql import days, money_sum, period

RECEIVABLES_MONTH_END_HISTORY = f"""
WITH changes AS (
    SELECT client, due_on, changed_at, coalesce(c.balance, 0) AS owed, owed - lag(owed, 1, 0) OVER history AS movement,
        lead(changed_at) OVER history AS replaced_at
    FROM balance_changes c JOIN ({AGED_INVOICES}) USING (receivable_id)
    WINDOW history AS (PARTITION BY receivable_id ORDER BY changed_at, change_id)),
months AS (
    SELECT client, unnest(generate_series(
        date_trunc('month', min(changed_at)), (SELECT max(changed_at) FROM balance_changes), INTERVAL 1 MONTH)) AS start
    FROM changes GROUP BY client),
seen AS (
    SELECT *, coalesce(replaced_at >= start + INTERVAL 1 MONTH, true) AS closes
    FROM months JOIN changes USING (client) WHERE changed_at < start + INTERVAL 1 MONTH)
SELECT client, {period("start")} AS period,
    {money_sum("owed", "changed_at < start AND coalesce(replaced_at >= start, true)")} AS opening_balance,
    {money_sum("movement", "changed_at >= start AND movement > 0")} AS increases,
    {money_sum("-movement", "changed_at >= start AND movement < 0")} AS decreases,
    {money_sum("owed", "closes")} AS closing_balance,
    {money_sum("owed", "closes AND due_on <= last_day(start)")} AS overdue_balance,
    count(*) FILTER (WHERE closes AND owed <> 0) AS open_count
FROM seen GROUP BY client, start"""

CLIENT_PAYMENT_BEHAVIOUR = f"""
WITH followed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY receivable_id ORDER BY changed_at, change_id) AS next_at
    FROM balance_changes WHERE balance IS NOT NULL),
last_owed AS (
    SELECT receivable_id, next_at FROM followed WHERE balance > 0
    QUALIFY row_number() OVER (PARTITION BY receivable_id ORDER BY changed_at DESC, change_id DESC) = 1),
timed AS (
    SELECT *, {days("invoiced_on", "CAST(next_at AS DATE)")} AS taken
    FROM ({AGED_INVOICES}) JOIN last_owed USING (receivable_id) WHERE invoiced_on IS NOT NULL)
SELECT client, CAST(year(invoiced_on) AS INTEGER) AS invoice_year, count(*) AS invoice_count,
    count(taken) AS settled_count, count(*) FILTER (WHERE taken > coalesce(credit_days, 0)) AS late_count,
    avg(taken) AS mean_days, median(CAST(taken AS DOUBLE)) AS median_days
FROM timed GROUP BY 1, 2"""
