"""DuckDB SQL equivalents of the ``kpis`` queries."""

from collections.abc import Callable

from quayside.plans.clearance_sql import CLEARANCE_LEAD_TIMES, OPERATION_STATUS
from quayside.plans.documents_sql import LEGAL_ENTITY
from quayside.plans.goods_sql import GOODS_CLASSIFICATION, GOODS_DESCRIPTIONS
from quayside.plans.operation_reports_sql import OPERATION_TIMES_REPORT
from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    is_blank,
    upper_trim,
    divide_half_even,
    two_month_span,
    trim_spaces,
)

_PORTS = {
    "AICM": "CIUDAD DE MÉXICO",
    "AIFA": "AIFA ESTADO DE MEXICO",
    "VERACRUZ": "VERACRUZ",
    "LAREDO": "LAREDO",
    "MANZANILLO": "MANZANILLO",
}
_PAID_OPERATIONS = f"SELECT * FROM ({OPERATION_FACTS}) JOIN ({OPERATION_STATUS}) USING (operation_id) WHERE paid_on IS NOT NULL"
_SHIPMENT_COUNT = "count(DISTINCT reference)"


def _mean_sql(metric: str) -> str:
    return f"CAST({divide_half_even(f'sum({metric})', f'count({metric})')} AS INTEGER)"


def _kpi_sql(name: str, period: str, member: str, value: str) -> str:
    return f"""SELECT '{name}' AS kpi, span, {period} AS period, {member} AS member, {value} AS value
        FROM report WHERE {member} IS NOT NULL GROUP BY 1, 2, 3, 4"""


def _port_count_sql(port: str) -> str:
    return f"{_SHIPMENT_COUNT} FILTER (WHERE branch = '{_PORTS[port]}') AS {port.lower()}_count"


def _port_days_sql(port: str) -> str:
    port_crossing_days = f"if(branch = '{_PORTS[port]}', entry_to_crossing, NULL)"
    return f"{_mean_sql(port_crossing_days)} AS {port.lower()}_days"


def _per_entity_sql(aggregate: Callable[[str], str], column: str, suffix: str) -> str:
    entity_exprs = {
        name: f"if(entity = '{name}', {column}, NULL)"
        for name in ("BRUNDEX", "ORZIVA", "QUELVAR")
    }
    return ", ".join(
        f"{aggregate(expr)} AS {name.lower()}_{suffix}"
        for name, expr in entity_exprs.items()
    )


KPI_PACK = f"""
WITH report AS MATERIALIZED (SELECT *, {two_month_span("paid_on")} AS span FROM ({OPERATION_TIMES_REPORT}))
{_kpi_sql("client_volume", "period", trim_spaces("client"), _SHIPMENT_COUNT)}
UNION ALL {_kpi_sql("branch_volume", "period", "branch", _SHIPMENT_COUNT)}
UNION ALL {_kpi_sql("family_volume", "'ALL'", "family", _SHIPMENT_COUNT)}
UNION ALL {_kpi_sql("amendments", "'ALL'", "'ALL'", _SHIPMENT_COUNT + " FILTER (WHERE declaration_code ILIKE 'R%')")}
UNION ALL {_kpi_sql("row_count", "period", "'ALL'", "count(*)")}
UNION ALL {_kpi_sql("crossing_by_client", "period", trim_spaces("client"), _mean_sql("entry_to_crossing"))}
UNION ALL {_kpi_sql("crossing_by_branch", "period", "branch", _mean_sql("entry_to_crossing"))}
UNION ALL {_kpi_sql("billing_by_client", "period", trim_spaces("client"), _mean_sql("entry_to_stamp"))}
UNION ALL {_kpi_sql("billing_by_branch", "period", "branch", _mean_sql("entry_to_stamp"))}"""

PORT_VOLUMES = f"""
SELECT span, port, {_SHIPMENT_COUNT} FILTER (WHERE branch = written) AS reference_count,
    CAST(row_number() OVER (PARTITION BY span ORDER BY reference_count DESC, port) AS INTEGER) AS rank_no
FROM ({_PAID_OPERATIONS}), (VALUES {", ".join(map(str, _PORTS.items()))}) ports(port, written)
GROUP BY span, port"""

CLIENT_BRANCH_PIVOT = f"""
SELECT {trim_spaces("client")} AS client, period, {", ".join([*map(_port_count_sql, _PORTS), *map(_port_days_sql, _PORTS)])}
FROM ({_PAID_OPERATIONS}) JOIN ({CLEARANCE_LEAD_TIMES}) USING (operation_id)
WHERE client IS NOT NULL
GROUP BY 1, 2"""

ENTITY_MONTH_PIVOT = f"""
SELECT period, {_per_entity_sql("count(DISTINCT {})".format, "reference", "count")},
    {_per_entity_sql(_mean_sql, "entry_to_crossing", "crossing_days")}, {_per_entity_sql(_mean_sql, "entry_to_stamp", "billing_days")}
FROM (SELECT *, {LEGAL_ENTITY} AS entity FROM ({_PAID_OPERATIONS})) JOIN ({CLEARANCE_LEAD_TIMES}) USING (operation_id)
WHERE entity IS NOT NULL GROUP BY period"""

TOP_FAMILIES = f"""
WITH counts AS (
    SELECT {trim_spaces("client")} AS client, span, family, {_SHIPMENT_COUNT} AS reference_count
    FROM ({_PAID_OPERATIONS}) JOIN ({GOODS_CLASSIFICATION}) USING (operation_id)
    WHERE client IS NOT NULL AND reference IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT client, span,
    CAST(row_number() OVER (PARTITION BY client, span ORDER BY reference_count DESC, family) AS INTEGER) AS rank_no,
    family, reference_count
FROM counts QUALIFY rank_no <= 5"""

_EXPLAINED_DELAYS = f"""
SELECT * FROM ({_PAID_OPERATIONS})
WHERE status = 'DELAYED' AND branch IS NOT NULL AND reason IS NOT NULL AND delay_party IS NOT NULL"""

DELAY_REASON_COUNTS = f"""
SELECT span, period, branch, reason, delay_party, {_SHIPMENT_COUNT} AS reference_count
FROM ({_EXPLAINED_DELAYS}) GROUP BY ALL"""

DELAY_REASON_CROSSTAB = f"""
SELECT span, branch, reason,
    {_SHIPMENT_COUNT} FILTER (WHERE period = span AND delay_party = 'AGENCIA') AS first_agency,
    {_SHIPMENT_COUNT} FILTER (WHERE period = span AND delay_party = 'CLIENTE') AS first_client,
    {_SHIPMENT_COUNT} FILTER (WHERE period > span AND delay_party = 'AGENCIA') AS second_agency,
    {_SHIPMENT_COUNT} FILTER (WHERE period > span AND delay_party = 'CLIENTE') AS second_client
FROM ({_EXPLAINED_DELAYS}) GROUP BY span, branch, reason"""

ON_TIME_RATE = f"""
WITH shipments AS (
    SELECT basis, period, if(overall, 'ALL', branch_type) AS branch_type, reference,
        bool_and(if(basis = 'target', target_status, status) = 'ON TIME') AS on_time
    FROM ({_PAID_OPERATIONS}), (VALUES ('completeness'), ('target')) bases(basis), (VALUES (true), (false)) levels(overall)
    WHERE reference IS NOT NULL
    GROUP BY 1, 2, 3, 4)
SELECT basis, period, branch_type, count(*) AS reference_count, count(*) FILTER (WHERE on_time) AS on_time_count,
    CAST(100 * on_time_count // reference_count AS INTEGER) AS on_time_pct
FROM shipments GROUP BY 1, 2, 3"""


def _client_group_review_sql(group: str, condition: str) -> str:
    return f"""(
WITH operations AS (SELECT * FROM main.operations WHERE {condition})
SELECT '{group}' AS client_group, * FROM (
    SELECT * FROM ({KPI_PACK})
    UNION ALL SELECT 'port_volume', span, 'ALL', port, reference_count FROM ({PORT_VOLUMES})
    UNION ALL
    SELECT 'on_time_pct', {two_month_span("CAST(period || '-01' AS DATE)")}, period, branch_type, on_time_pct
    FROM ({ON_TIME_RATE}) WHERE basis = 'completeness'))"""


_IS_QUELVAR = f"contains({upper_trim('client')}, 'QUELVAR')"
_IS_ALIANZA = f"""{upper_trim("client")} IN ('BRUNDEX SA', 'ORZIVA SA')
    OR {_IS_QUELVAR} AND starts_with({upper_trim("business_unit")}, 'GENERAL')"""
CLIENT_GROUP_REVIEW = f"{_client_group_review_sql('QUELVAR', _IS_QUELVAR)} UNION ALL {_client_group_review_sql('ALIANZA', _IS_ALIANZA)}"

_DELAYED_OPERATIONS = f"SELECT * FROM ({_PAID_OPERATIONS}) WHERE status = 'DELAYED' AND branch IS NOT NULL AND reference IS NOT NULL"

DELAYED_BY_PRODUCT = f"""
SELECT span, branch, family, g.goods, {_SHIPMENT_COUNT} AS reference_count
FROM ({_DELAYED_OPERATIONS}) JOIN ({GOODS_CLASSIFICATION}) g USING (operation_id)
WHERE g.goods IS NOT NULL GROUP BY ALL"""

DELAYED_REFERENCES = f"""
SELECT span, branch, reference,
    list_sort(coalesce(list(DISTINCT g.goods) FILTER (WHERE NOT {is_blank("g.goods")}), [])) AS goods
FROM ({_DELAYED_OPERATIONS}) JOIN ({GOODS_DESCRIPTIONS}) g USING (operation_id) GROUP BY 1, 2, 3"""
