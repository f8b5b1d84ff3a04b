"""DuckDB SQL equivalents of the ``goods_upkeep`` plans, with exact counts for checking their estimates."""

from quayside.plans.goods_sql import DESCRIBED_OPERATIONS, GOODS_CLASSIFICATION
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    is_missing,
    money_sum,
    rule_matches,
)

RULE_HIT_AUDIT = f"""
WITH tested AS (
    SELECT true AS is_invoice, receivable_id AS id, goods, operation_type FROM receivables
    UNION ALL SELECT false, operation_id, goods, operation_type FROM ({DESCRIBED_OPERATIONS})),
hits AS (
    SELECT rule_set, priority, first_value(priority) OVER row_and_set AS winner,
        first_value(label) OVER row_and_set AS winning_label
    FROM tested JOIN label_rules rule ON is_invoice = (rule_set = 'business_line') AND {rule_matches("tested")}
    WINDOW row_and_set AS (PARTITION BY id, rule_set ORDER BY priority))
SELECT rule_set, priority, pattern, label, count(winner) AS match_count,
    count(*) FILTER (WHERE winner = priority) AS win_count,
    count(*) FILTER (WHERE winning_label <> label) AS overruled_count,
    CASE WHEN match_count = 0 THEN 'unused' WHEN win_count = 0 THEN 'hidden' ELSE 'active' END AS verdict
FROM label_rules LEFT JOIN hits USING (rule_set, priority) GROUP BY 1, 2, 3, 4"""

CATALOG_CONFLICTS = f"""
WITH conflicts AS (
    SELECT upper(rtrim(c.description, ' ')) AS description, list_sort(list(DISTINCT list_name)) AS list_names,
        count(*) AS catalog_rows
    FROM goods_catalog c WHERE NOT {is_blank("c.description")} GROUP BY 1 HAVING count(DISTINCT list_name) > 1)
SELECT description, list_names, catalog_rows, count(operation_id) AS operation_count,
    {money_sum("customs_value")} AS customs_value
FROM conflicts LEFT JOIN ({DESCRIBED_OPERATIONS}) ON upper(rtrim(goods, ' ')) = description GROUP BY 1, 2, 3"""

UNCLASSIFIED_GOODS_BACKLOG = f"""
WITH backlog AS (
    SELECT {upper_trim("g.goods")} AS goods, count(DISTINCT operation_id) AS operation_count,
        count(DISTINCT nullif({upper_trim("client")}, '')) AS client_count, max(paid_on) AS last_paid_on
    FROM ({GOODS_CLASSIFICATION}) g JOIN ({OPERATION_FACTS}) USING (operation_id)
    WHERE goods_class = 'SIN CLASIFICACION' AND NOT {is_blank("g.goods")} GROUP BY 1)
SELECT *, row_number() OVER ranking AS rank_no,
    sum(operation_count) OVER ranking / sum(operation_count) OVER () AS cumulative_share
FROM backlog WINDOW ranking AS (ORDER BY operation_count DESC, goods)"""

# DuckDB computes edit distance in bytes, so non-ASCII characters are mapped to single-byte
# placeholders. Lowercase letters are safe to use because the normalized text is uppercase.
MISSPELLED_GOODS_MATCHES = f"""
WITH listed AS (
    SELECT {upper_trim("c.description")} AS description, list_sort(list(DISTINCT list_name)) AS list_names
    FROM goods_catalog c WHERE NOT {is_missing("c.description")} GROUP BY 1),
texts AS (
    SELECT {upper_trim("t.goods")} AS goods, count(*) AS row_count
    FROM (SELECT goods FROM operations UNION ALL SELECT goods FROM entry_references) t
    WHERE NOT {is_missing("t.goods")} AND {upper_trim("t.goods")} NOT IN (SELECT description FROM listed) GROUP BY 1),
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters, 'abcdefghijklmnopqrstuvwxyz' AS stand_ins
    FROM (SELECT unnest(regexp_extract_all(goods, '[^[:ascii:]]')) AS letter
        FROM (SELECT goods FROM texts UNION SELECT description FROM listed))),
plain_texts AS MATERIALIZED (SELECT texts.*, translate(goods, letters, stand_ins) AS plain FROM texts, wide),
plain_listed AS MATERIALIZED (SELECT listed.*, translate(description, letters, stand_ins) AS plain FROM listed, wide)
SELECT goods, description, CAST(levenshtein(t.plain, l.plain) AS INTEGER) AS distance, list_names, row_count
FROM plain_texts t JOIN plain_listed l ON length(t.plain) BETWEEN length(l.plain) - 2 AND length(l.plain) + 2
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY goods ORDER BY distance, description) = 1"""

INTAKE_GOODS_COUNTS = f"""
WITH counted AS (
    SELECT {upper_trim("e.goods")} AS goods, count(*) AS row_count FROM entry_references e
    WHERE NOT {is_missing("e.goods")} GROUP BY 1)
SELECT *, EXISTS (FROM goods_catalog WHERE {upper_trim("description")} = goods) AS in_catalog FROM counted"""
