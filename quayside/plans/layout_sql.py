"""DuckDB SQL equivalents of the ``layout`` queries."""

from quayside.plans.clearance_sql import CLEARANCE_LEAD_TIMES, OPERATION_STATUS
from quayside.plans.goods_sql import DESCRIBED_OPERATIONS
from quayside.plans.terms_sql import WHITESPACE_CHARS, is_blank, strip_whitespace

MONTH_NAMES = """['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
    'Octubre', 'Noviembre', 'Diciembre']"""


def _extract_container_part(group_index: int) -> str:
    pattern = rf"(?i)^(\d+)[{WHITESPACE_CHARS}]+CONTENEDORES?[{WHITESPACE_CHARS}]+([^()]+?)(?:[{WHITESPACE_CHARS}]*\(([^()]+)\))?$"
    return strip_whitespace(f"regexp_extract(packed, '{pattern}', {group_index})")


PACKAGING_BREAKDOWN = f"""
SELECT operation_id,
    CAST(if({is_blank("containers")}, 0, len(string_split(containers, ','))) AS INTEGER) AS container_count,
    TRY_CAST({_extract_container_part(1)} AS INTEGER) AS stated_count,
    {_extract_container_part(2)} AS container_type,
    {_extract_container_part(3)} AS pallets,
    if(packed ILIKE '%BULT%' AND packed NOT ILIKE '%CONTENEDOR%', packed, '') AS packages,
    coalesce(stated_count <> container_count, false) AS count_differs
FROM (SELECT *, coalesce({strip_whitespace("packaging")}, '') AS packed FROM operations)"""

CUSTOMS_LAYOUT_REPORT = f"""
SELECT operation_id, period, branch, branch_type, reference, client, licence,
    if(NOT amended, declaration_no, NULL) AS original_no, if(amended, declaration_no, NULL) AS amended_no,
    operation_type, declaration_code, exchange_rate, customs_office, containers, container_count, gross_weight,
    container_type, pallets, packages, commercial_value, customs_value, insurance, freight, packing, other_charges,
    duty_rate, duty, surcharge, processing_fee, vat, prevalidation, prevalidation_vat, taxes, funding_tier,
    supplier_invoices, suppliers, incoterm, origin_country, seller_country, currency, master_waybill, house_waybill,
    tariff_codes, goods, goods_type, refrigerated,
    if({is_blank("rented_unit")}, express_unit, rented_unit) AS vehicle,
    if({is_blank("rented_plates")}, express_plates, rented_plates) AS plates,
    entry_date, paid_on, entry_to_payment AS clearance_days, reason, expense_account, permits
FROM ({DESCRIBED_OPERATIONS})
JOIN ({PACKAGING_BREAKDOWN}) USING (operation_id)
JOIN ({CLEARANCE_LEAD_TIMES}) USING (operation_id)
JOIN ({OPERATION_STATUS}) USING (operation_id)
WHERE paid_on IS NOT NULL"""

CONTAINER_REPORT = f"""
SELECT direction, operation_id, period, original_no, amended_no, operation_type, declaration_code, containers,
    container_count, gross_weight, origin_country, goods, paid_on, {MONTH_NAMES}[month(paid_on)] AS month_name,
    container_type, pallets, packages
FROM ({CUSTOMS_LAYOUT_REPORT})
JOIN (VALUES ('import', '%importación%'), ('export', '%exportación%')) lists(direction, mark)
    ON lower(operation_type) LIKE mark
WHERE container_count > 0"""
