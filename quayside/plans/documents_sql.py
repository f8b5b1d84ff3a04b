"""DuckDB SQL equivalents of the ``documents`` plans.

SQL cannot open ZIP files, so queries that need their contents read an ``archive_members`` table
with the same columns as the output of ``archive_member_scan``.
"""

from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    WHITESPACE_CHARS,
    upper_trim,
    period,
    parse_date,
    strip_whitespace,
    null_if_blank,
)

_WHITESPACE = f"[{WHITESPACE_CHARS}]"
_DATE = r"(\d\d/\d\d/\d\d\d\d)"
_DECLARATION_NO = rf"(?i)PEDIMENTO:{_WHITESPACE}*(\d[\d{WHITESPACE_CHARS}]*)"
_OFFICE = rf"(?i)ADUANA:{_WHITESPACE}*(\d+)"
_LICENCE = rf"(?i)PATENTE:{_WHITESPACE}*(\d+)"
_ENTRY = rf"(?i)ENTRADA:{_WHITESPACE}*{_DATE}"
_PAYMENT = rf"(?i)(?:^|[^\pL\pN_])PAGO:{_WHITESPACE}*{_DATE}"
_AMOUNT = rf"(?i)IMPORTE PAGADO:{_WHITESPACE}*\${_WHITESPACE}*([\d,.]+)"
_DECLARED_ITEM = rf"(?m)^\d+{_WHITESPACE}+\d{{8}}{_WHITESPACE}+[\d{WHITESPACE_CHARS}.,A-Z]+\n([A-ZÁÉÍÓÚÑ][^\n]{{3,}})"
_BILL_VENDOR = rf"(?i)PROVEEDOR:{_WHITESPACE}*(.*)"
_BILL_PAYMENT = rf"PAGO{_WHITESPACE}+{_DATE}"
_BILL_ITEM = rf"\d{{3}}{_WHITESPACE}+\d{{8}}{_WHITESPACE}+.*?\n{_WHITESPACE}*(.*?)\n"


def _extract_first_sql(pattern: str, default: str = "'S/D'") -> str:
    match_sql = strip_whitespace(f"regexp_extract(text, '{pattern}', 1)")
    return f"if(regexp_matches(text, '{pattern}'), {match_sql}, {default})"


def _extract_all_sql(pattern: str, default: str = "'S/D'") -> str:
    matches_sql = f"list_transform(regexp_extract_all(text, '{pattern}', 1), lambda item: {strip_whitespace('item')})"
    return f"if(regexp_matches(text, '{pattern}'), array_to_string({matches_sql}, ' / '), {default})"


LEGAL_ENTITY = f"""
CASE WHEN {upper_trim("client")} = 'BRUNDEX SA' THEN 'BRUNDEX' WHEN {upper_trim("client")} = 'ORZIVA SA' THEN 'ORZIVA'
    WHEN {upper_trim("client")} LIKE '%QUELVAR%' AND {upper_trim("business_unit")} LIKE 'GENERAL%' THEN 'QUELVAR' END"""

DOCUMENT_WORKLIST = f"""
WITH wanted AS (
    SELECT DISTINCT {period("invoiced_on")} AS period, coalesce({LEGAL_ENTITY}, 'UNROUTED') AS entity,
        {upper_trim("reference")} AS reference
    FROM ({OPERATION_FACTS}) o WHERE invoiced_on IS NOT NULL AND regexp_matches(o.reference, '(?i)^(MNS|LT)'))
SELECT *, row_number() OVER (PARTITION BY period, entity ORDER BY reference) AS list_no,
    count(*) OVER (PARTITION BY period, entity) AS list_size
FROM wanted"""

PORTAL_INVOICE_LOAD = rf"""
WITH digits AS (
    SELECT *, regexp_replace(coalesce(amount, ''), '[$,{WHITESPACE_CHARS}]', '', 'g') AS bare,
        split_part(bare, '.', 2) || '00' AS fraction,
        TRY_CAST(ltrim(split_part(bare, '.', 1), '+-') || fraction[:2] AS HUGEINT) AS cents,
        rtrim(fraction[3:], '0') AS rest
    FROM portal_invoices),
valued AS (
    SELECT *, CASE WHEN bare IN ('', 'nan', 'None') THEN 0
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') THEN if(bare LIKE '-%', -1, 1)
            * (cents + CASE WHEN rest > '5' THEN 1 WHEN rest = '5' THEN cents % 2 ELSE 0 END) END AS nearest
    FROM digits)
SELECT portal_id, nullif(upper({strip_whitespace("reference")}), '') AS reference,
    CAST(CAST(TRY_CAST(nearest AS DECIMAL(18, 0)) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(nearest AS DECIMAL(18, 0)) IS NOT NULL AS accepted,
    {parse_date("pay_date")} AS paid_on, {null_if_blank("goods")} AS goods, {null_if_blank("invoice_no")} AS invoice_no,
    {null_if_blank("vendor")} AS vendor
FROM valued"""

DECLARATION_TABLE = f"""
WITH documents AS (
    SELECT file_name, string_agg(coalesce(text, ''), chr(10) ORDER BY page_no) AS text
    FROM declaration_pages WHERE file_name ILIKE '%.pdf' GROUP BY file_name)
SELECT file_name,
    coalesce(upper(nullif(regexp_extract(file_name, '^[A-Za-z]+[0-9]+'), '')), replace(file_name, '.pdf', ''))
        AS reference,
    replace({_extract_first_sql(_DECLARATION_NO)}, ' ', '') AS declaration_no,
    {_extract_first_sql(_OFFICE)} AS customs_office, {_extract_first_sql(_LICENCE)} AS licence, {_extract_first_sql(_ENTRY)} AS entry_date,
    {_extract_first_sql(_PAYMENT)} AS pay_date, {_extract_first_sql(_AMOUNT)} AS amount_paid, {_extract_all_sql(_DECLARED_ITEM)} AS description
FROM documents"""

ARCHIVE_INVOICE_FIELDS = f"""
SELECT archive_name, member_no, member_name, {_extract_first_sql(_BILL_VENDOR, "NULL")} AS vendor,
    {_extract_first_sql(_BILL_PAYMENT, "NULL")} AS pay_date, {_extract_all_sql(_BILL_ITEM, "NULL")} AS goods
FROM archive_members WHERE is_pdf"""
