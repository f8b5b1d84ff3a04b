"""DuckDB SQL equivalents of the ``operation_reports`` plans."""

from quayside.plans.clearance_sql import (
    CLEARANCE_LEAD_TIMES,
    LEAD_TIME_BANDS,
    OPERATION_STATUS,
)
from quayside.plans.goods_sql import GOODS_CLASSIFICATION, classified_by
from quayside.plans.terms_sql import OPERATION_FACTS, upper_trim

_BASE_COLUMNS = """o.operation_id, catalog_class, period, paid_on, branch, branch_type, reference, declaration_no,
    declaration_code, operation_type, customs_office, client, business_unit, master_waybill, house_waybill"""

OPERATION_TIMES_REPORT = f"""
SELECT {_BASE_COLUMNS}, carrier, g.goods, goods_class, family,
    times.* EXCLUDE (operation_id), bands.* EXCLUDE (operation_id), reason, completeness, relative_day
FROM ({OPERATION_FACTS}) o
JOIN ({GOODS_CLASSIFICATION}) g USING (operation_id)
JOIN ({CLEARANCE_LEAD_TIMES}) times USING (operation_id)
JOIN ({LEAD_TIME_BANDS}) bands USING (operation_id)
JOIN ({OPERATION_STATUS}) s USING (operation_id)
WHERE paid_on IS NOT NULL"""

CORRESPONDENT_OPERATIONS = f"""
SELECT {_BASE_COLUMNS}, g.goods, goods_class, family, entered_on, crossing_date, received_on, invoiced_on, stamped_on, reason
FROM ({OPERATION_FACTS}) o
JOIN ({classified_by("partner_class")}) g USING (operation_id)
JOIN ({OPERATION_STATUS}) s USING (operation_id)
WHERE contains({upper_trim("branch")}, 'CORRESPONSALIAS') AND paid_on IS NOT NULL"""

CORRESPONDENT_OPERATIONS_REPORT = f"""
SELECT * FROM ({CORRESPONDENT_OPERATIONS}) WHERE paid_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"""
