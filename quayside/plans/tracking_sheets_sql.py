"""DuckDB SQL equivalents of the ``tracking_sheets`` plans."""

from quayside.plans.terms_sql import WHITESPACE_CHARS, strip_whitespace

_SHEETS = "['T&T No Productivo', 'Track and Trace']"
_IS_WORKBOOK = "file_name LIKE '%.xlsx' AND file_name NOT LIKE '%CONSOLIDADO%'"
_CELLS = f"""
SELECT file_name, sheet, row_no, modified_at, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
FROM tracking_rows WHERE {_IS_WORKBOOK} AND list_contains({_SHEETS}, sheet)"""

SHEET_HEADERS = f"""
SELECT file_name, sheet, modified_at AS header_time, regexp_replace({strip_whitespace("cell")}, '[{WHITESPACE_CHARS}]+', ' ', 'g') AS name,
    min(place) AS place
FROM ({_CELLS}) WHERE row_no = 1 AND name <> '' GROUP BY 1, 2, 3, 4"""

RECORD_VALUES = f"""
SELECT file_name, sheet, row_no, modified_at, list_sort(list(name || '=' || cell)) AS fields,
    map_from_entries(list((name, cell))) AS cell_of
FROM ({_CELLS}) JOIN ({SHEET_HEADERS}) USING (file_name, sheet, place)
WHERE row_no >= 2 AND cell <> '' GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

CONTRIBUTING_HEADERS = f"SELECT * FROM ({SHEET_HEADERS}) SEMI JOIN ({RECORD_VALUES}) USING (file_name, sheet)"

TRACKING_SHEET_RECORDS = f"SELECT * EXCLUDE (cell_of) FROM ({RECORD_VALUES})"

SNAPSHOT_MANIFEST = f"""
WITH files AS (
    SELECT file_name, max(modified_at) AS modified_at, list(DISTINCT sheet) AS sheets, count(*) AS row_count,
        CASE WHEN file_name NOT LIKE '%.xlsx' THEN 'not_workbook'
            WHEN file_name LIKE '%CONSOLIDADO%' THEN 'earlier_output' END AS skip_reason
    FROM tracking_rows GROUP BY file_name)
SELECT file_name, modified_at, skip_reason,
    if(skip_reason IS NULL, row_number() OVER (PARTITION BY skip_reason ORDER BY modified_at, file_name), NULL)
        AS file_rank,
    list_filter({_SHEETS}, lambda name: NOT list_contains(sheets, name)) AS absent_sheets, row_count
FROM files"""

TRACKING_SHEET_PROBLEMS = f"""
WITH expected AS (
    SELECT file_name, unnest({_SHEETS}) AS sheet
    FROM (SELECT DISTINCT file_name FROM tracking_rows WHERE {_IS_WORKBOOK}))
SELECT file_name, sheet,
    CASE WHEN count(row_no) = 0 THEN 'absent' WHEN bool_and(row_no <> 1) THEN 'headerless' ELSE 'no_records' END
        AS problem
FROM (FROM expected ANTI JOIN ({RECORD_VALUES}) USING (file_name, sheet))
LEFT JOIN tracking_rows USING (file_name, sheet) GROUP BY 1, 2"""

TRACKING_COLUMN_DRIFT = f"""
WITH columns AS (
    SELECT sheet, name, min((header_time, file_name, place)) AS first_seen,
        first(file_name ORDER BY header_time, file_name) AS first_file,
        last(file_name ORDER BY header_time, file_name) AS last_file, count(*) AS file_count
    FROM ({CONTRIBUTING_HEADERS}) GROUP BY 1, 2)
SELECT sheet, name AS column_name,
    CAST(row_number() OVER (PARTITION BY sheet ORDER BY first_seen) AS INTEGER) AS column_no,
    first_file, last_file, file_count,
    (SELECT count(cell_of[name]) FROM ({RECORD_VALUES}) r WHERE r.sheet = columns.sheet) AS value_count
FROM columns"""


def _resolve_header(*aliases: str) -> str:
    exact = "max(name) FILTER (WHERE name = '{0}')"
    case_insensitive = "arg_max(name, place) FILTER (WHERE lower(name) = lower('{0}'))"
    return f"coalesce({', '.join(template.format(alias) for alias in aliases for template in (exact, case_insensitive))})"


_GOODS_HEADER = _resolve_header(
    "Mercancía",
    "Mercancia",
    "MERCANCIA",
    "DESCRIPCIÓN_PRODUCTO",
    "Descripcion_Producto",
    "DESCRIPCION_PRODUCTO",
)

TRACKING_STANDARD_COLUMNS = f"""
WITH resolved AS (
    SELECT file_name, sheet, {_resolve_header("Sucursal", "SUCURSAL")} AS branch_in, {_GOODS_HEADER} AS goods_in,
        {_resolve_header("MOTIVO DE RETRASO COMPLETO", "MOTIVO_RETRASO", "MotivoRetraso")} AS reason_in,
        {_resolve_header("IMPUTABLE A")} AS party_in
    FROM ({SHEET_HEADERS}) GROUP BY 1, 2)
SELECT file_name, sheet, row_no, cell_of[branch_in] AS branch, cell_of[goods_in] AS goods, cell_of[reason_in] AS reason,
    if(party_in IS NULL, 'CLIENTE', cell_of[party_in]) AS party
FROM ({RECORD_VALUES}) JOIN resolved USING (file_name, sheet) WHERE branch_in IS NOT NULL"""
