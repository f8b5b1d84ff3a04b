"""DuckDB SQL equivalents of the ``publishing`` plans."""

from quayside.plans.layout_sql import MONTH_NAMES
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    money_sum,
    period,
    two_month_span,
)

PERIOD_CALENDAR = f"""
WITH paid AS (SELECT paid_on FROM ({OPERATION_FACTS})),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(paid_on)), max(paid_on), INTERVAL 1 MONTH)) AS DATE)
        AS first_day
    FROM paid)
SELECT {period("first_day")} AS period,
    upper({MONTH_NAMES}[month(first_day)]) || ' ' || year(first_day) AS label,
    first_day, last_day(first_day) AS last_day,
    {period("first_day - 1")} AS previous_period,
    {two_month_span("first_day")} AS span,
    last_day(first_day) + 1 AS publish_on,
    CAST(first_day - INTERVAL 2 MONTH AS DATE) AS lookback_from,
    first_day - 1 AS lookback_to,
    (SELECT count(*) FROM paid WHERE paid_on BETWEEN first_day AND last_day(first_day)) AS operation_count
FROM months"""

LAYOUT_RESTATEMENTS = f"""
SELECT {upper_trim("o.client")} AS client, period, count(*) FILTER (WHERE NOT late) AS published_rows,
    count(*) FILTER (WHERE late) AS late_rows, {money_sum("taxes", "NOT late")} AS published_taxes,
    {money_sum("taxes", "late")} AS late_taxes, max(recorded_at) AS last_recorded_at
FROM (SELECT *, {period("recorded_at")} > period AS late FROM ({OPERATION_FACTS})) o
WHERE paid_on IS NOT NULL AND NOT {is_blank("o.client")} GROUP BY 1, 2 HAVING bool_or(late)"""
