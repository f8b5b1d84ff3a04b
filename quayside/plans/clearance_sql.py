"""DuckDB SQL equivalent of ``clearance``."""

from quayside.plans.terms_sql import (
    CUTOFF_DATE,
    OPERATION_FACTS,
    is_blank,
    days,
    upper_trim,
    count_weekdays,
)


def _band_sql(
    duration: str, overflow: str = "más de 16 días", invalid: str = "SIN DATO"
) -> str:
    return f"""CASE WHEN {duration} IN (0, 1) THEN '1 día o menos' WHEN {duration} IN (2, 3) THEN '2 a 3 días'
        WHEN {duration} IN (4, 5) THEN '4 a 5 días' WHEN {duration} BETWEEN 6 AND 10 THEN '6 a 10 días'
        WHEN {duration} BETWEEN 11 AND 15 THEN '11 a 15 días' WHEN {duration} > 15 THEN '{overflow}' ELSE '{invalid}' END"""


def _invalid_date_sql(raw_col: str, date_col: str) -> str:
    return (
        f"CASE WHEN {date_col} IS NULL AND NOT {is_blank(raw_col)} THEN '{raw_col}' END"
    )


_DELIVERY_START_DATE = "if(correspondent, crossing_date, entered_on)"

CLEARANCE_LEAD_TIMES = f"""
SELECT operation_id,
    {count_weekdays("entered_on", "paid_on")} AS entry_to_payment,
    if(crossing_date < entered_on, 0, {count_weekdays("entered_on", "crossing_date")} - 1) AS entry_to_crossing,
    if({is_blank("delivery_date")}, 0, {days(_DELIVERY_START_DATE, "delivered_on")}) AS entry_to_delivery,
    if({is_blank("entry_date")}, 0, {count_weekdays("entered_on", "stamped_on")}) AS entry_to_stamp,
    if({is_blank("declaration_pay_date")}, 0, {count_weekdays("declared_on", "crossing_date")}) AS payment_to_crossing,
    {days("entered_on", "paid_on")} AS entry_to_payment_calendar,
    {days("crossing_date", "delivered_on")} AS crossing_to_delivery,
    {days("delivered_on", "received_on")} AS delivery_to_receipt,
    {count_weekdays("delivered_on", "if(correspondent, delivered_on, invoiced_on)")} AS delivery_to_invoice,
    {count_weekdays("received_on", "stamped_on")} AS receipt_to_stamp
FROM ({OPERATION_FACTS})"""

LEAD_TIME_BANDS = f"""
WITH counted AS (
    SELECT *,
        {count_weekdays("entered_on", "paid_on")} AS to_payment,
        {count_weekdays("entered_on", "crossing_date")} - 1 AS to_crossing,
        {count_weekdays(_DELIVERY_START_DATE, "delivered_on")} AS to_delivery,
        {count_weekdays("entered_on", "stamped_on")} AS to_stamp,
        {count_weekdays("declared_on", "crossing_date")} AS to_release,
        {days("crossing_date", "delivered_on")} AS in_transit,
        {days("delivered_on", "invoiced_on")} AS to_invoice
    FROM ({OPERATION_FACTS}))
SELECT operation_id,
    {_band_sql("to_payment", "16 o más días", "16 o más días")} AS payment_band,
    {_band_sql("to_crossing", "16 o más días")} AS crossing_band,
    if({is_blank("delivery_date")}, 'Sin Dato', {_band_sql("to_delivery", "mas de 16 dias", "SIN FECHA DE ENTREGA")})
        AS delivery_band,
    if({is_blank("entry_date")}, 'Sin Dato', {_band_sql("to_stamp")}) AS stamp_band,
    if({is_blank("declaration_pay_date")}, 'Sin Dato', {_band_sql("to_release")}) AS release_band,
    if({is_blank("delivery_date")}, 'SIN DATO', {_band_sql("in_transit", invalid="Sin dato")}) AS transit_band,
    {_band_sql("to_invoice")} AS invoice_band
FROM counted"""

OPERATION_STATUS = f"""
SELECT operation_id,
    CASE WHEN {upper_trim("branch")} = 'CIUDAD DE MÉXICO' THEN 'AÉREO AICM'
        WHEN {upper_trim("branch")} = 'AIFA ESTADO DE MEXICO' THEN 'AÉREO AIFA'
        WHEN {upper_trim("branch")} = 'VERACRUZ' THEN 'MARÍTIMO VERACRUZ'
        WHEN contains({upper_trim("reference")}, 'LT') THEN 'LAREDO'
        WHEN contains({upper_trim("reference")}, 'MNS') THEN 'MANZANILLO'
        ELSE 'CORRESPONSALIAS' END AS branch_type,
    if({upper_trim("delay_reason")} = 'OTRO', delay_reason_other, delay_reason) AS reason,
    CASE WHEN {is_blank("delivery_date")} THEN 0 WHEN invoice_date IS NULL THEN 2
        WHEN delivered_on IS NOT NULL THEN 1 ELSE 0 END AS completeness,
    if(completeness = 1, 'ON TIME', 'DELAYED') AS status,
    if(entry_to_crossing <= if(branch_type LIKE 'AÉREO%', 3, 5), 'ON TIME', 'DELAYED') AS target_status,
    CASE WHEN paid_on < {CUTOFF_DATE} THEN 'Es anterior' WHEN paid_on = {CUTOFF_DATE} THEN 'Es hoy'
        WHEN paid_on > {CUTOFF_DATE} THEN 'Es posterior' END AS relative_day
FROM ({OPERATION_FACTS}) JOIN ({CLEARANCE_LEAD_TIMES}) USING (operation_id)"""

OPERATIONS_TYPED_LOAD = f"""
SELECT operation_id, nullif({upper_trim("reference")}, '') AS reference, nullif(invoice_number, '') AS invoice_key,
    period, paid_on, entered_on, declared_on, delivered_on, received_on, invoiced_on, stamped_on,
    list_sort(list_filter([
        {_invalid_date_sql("entry_date", "entered_on")}, {_invalid_date_sql("declaration_pay_date", "declared_on")},
        {_invalid_date_sql("delivery_date", "delivered_on")}, {_invalid_date_sql("billing_receipt_date", "received_on")},
        {_invalid_date_sql("invoice_date", "invoiced_on")}, {_invalid_date_sql("stamp_date", "stamped_on")}
    ], lambda name: name IS NOT NULL)) AS bad_fields,
    CASE WHEN {is_blank("reference")} THEN 'no_reference' WHEN paid_on IS NULL THEN 'no_paid_date' END AS reject_reason
FROM ({OPERATION_FACTS})"""
