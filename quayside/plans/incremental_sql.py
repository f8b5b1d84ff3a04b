"""DuckDB SQL equivalents of the ``incremental`` plans, each written as a full recomputation."""

from quayside.plans.goods_sql import CATALOG_LISTS, DESCRIBED_OPERATIONS
from quayside.plans.terms_sql import OPERATION_FACTS, first_matching_rule, money_sum
from quayside.plans.tracking_sql import FIXED_KEY_RECORDS, IS_LATEST

LATE_ROWS_PERIOD_REFRESH = f"""
SELECT period, count(*) FILTER (WHERE recorded_at < TIMESTAMP '2026-07-01') AS first_rows, count(*) AS final_rows,
    {money_sum("taxes")} AS taxes,
    CASE WHEN first_rows = 0 THEN 'created' WHEN final_rows > first_rows THEN 'replaced' ELSE 'kept' END AS action
FROM ({OPERATION_FACTS}) WHERE paid_on IS NOT NULL GROUP BY period"""

TRACKING_UPSERT = f"""
SELECT file_name, sheet, row_no, modified_at, row_key, fields,
    CASE WHEN year(modified_at) = 2025 THEN 'kept'
        WHEN row_key IS NOT NULL AND bool_or(year(modified_at) = 2025) OVER (PARTITION BY sheet, row_key) THEN 'updated'
        ELSE 'inserted' END AS action
FROM ({FIXED_KEY_RECORDS}) QUALIFY {IS_LATEST}"""

RULE_CHANGE_RECLASSIFICATION = f"""
WITH listed AS (
    SELECT *, coalesce((SELECT min(list_name) FROM ({CATALOG_LISTS}) WHERE description = upper(rtrim(goods, ' '))),
        'SIN CLASIFICACION') AS fallback
    FROM ({DESCRIBED_OPERATIONS})),
classes AS (
    SELECT operation_id, goods, coalesce({first_matching_rule("goods_class", "listed")}, fallback) AS old_class,
        coalesce({first_matching_rule("partner_class", "listed")}, fallback) AS new_class,
        {first_matching_rule("partner_class", "listed", "priority")} AS priority
    FROM listed)
SELECT * FROM classes WHERE old_class <> new_class"""
