"""DuckDB SQL equivalents of the ``goods`` plans."""

from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    first_matching_rule,
    upper_trim,
    trim_spaces,
)

_KEYS = f"""nullif(replace({upper_trim("reference")}, '/', ''), '') AS shipment,
    nullif(right({upper_trim("declaration_no")}, 7), '') AS serial, nullif({trim_spaces("goods")}, '') AS own"""

GOODS_DESCRIPTIONS = f"""
WITH notes AS (SELECT {_KEYS} FROM entry_references WHERE NOT {is_blank("goods")}),
candidates AS (
    SELECT operation_id, goods, own,
        correspondent OR coalesce(regexp_matches({upper_trim("reference")}, 'LT|MNS'), false) AS notes_first,
        (SELECT own FROM notes WHERE notes.shipment = o.shipment AND notes.serial = o.serial
            ORDER BY upper(own) DESC, own DESC LIMIT 1) AS fine,
        (SELECT own FROM notes WHERE notes.shipment = o.shipment ORDER BY upper(own) DESC, own DESC LIMIT 1) AS coarse
    FROM (SELECT *, {_KEYS} FROM ({OPERATION_FACTS})) o)
SELECT operation_id,
    if(notes_first, coalesce(fine, own, coarse, goods), coalesce(own, fine, coarse, goods)) AS goods,
    CASE WHEN notes_first AND fine IS NOT NULL THEN 'fine' WHEN own IS NOT NULL THEN 'own'
        WHEN fine IS NOT NULL THEN 'fine' WHEN coarse IS NOT NULL THEN 'coarse' ELSE 'none' END AS goods_source
FROM candidates"""

DESCRIBED_OPERATIONS = f"""
SELECT o.* REPLACE (d.goods AS goods) FROM ({OPERATION_FACTS}) o JOIN ({GOODS_DESCRIPTIONS}) d USING (operation_id)"""

CATALOG_LISTS = f"""
SELECT DISTINCT upper(rtrim(description, ' ')) AS description, list_name
FROM goods_catalog WHERE NOT {is_blank("description")}"""


def classified_by(rule_set: str) -> str:
    return f"""
    SELECT operation_id, coalesce(list_name, 'none') AS catalog_class, goods,
        coalesce({first_matching_rule(rule_set, "o")}, list_name, 'SIN CLASIFICACION') AS goods_class,
        coalesce({first_matching_rule("family", "o")}, 'SIN FAMILIA') AS family
    FROM ({DESCRIBED_OPERATIONS}) o LEFT JOIN ({CATALOG_LISTS}) ON description = upper(rtrim(goods, ' '))"""


GOODS_CLASSIFICATION = classified_by("goods_class")
