"""DuckDB SQL equivalents of the ``tracking`` plans."""

from quayside.plans.terms_sql import (
    OPERATION_FACTS,
    days,
    upper_trim,
    connected_components,
    parse_date,
    strip_whitespace,
)
from quayside.plans.tracking_sheets_sql import CONTRIBUTING_HEADERS, RECORD_VALUES


def _normalize_cell(header_expr: str) -> str:
    return f"upper({strip_whitespace(f'cell_of[{header_expr}]')})"


def keyed_records_sql(keys_sql: str) -> str:
    """Build SQL that adds ``row_key`` to each record, using the ``(sheet, key)`` rows returned by ``keys_sql``."""
    return f"""
    SELECT *, if(array_to_string(parts, '') <> '', array_to_string(parts, '||'), NULL) AS row_key
    FROM (SELECT *, {_KEY_PARTS} AS parts FROM ({RECORD_VALUES}) LEFT JOIN ({keys_sql}) USING (sheet))"""


_KEY_PARTS = (
    f"list_transform(key, lambda name: coalesce({_normalize_cell('name')}, ''))"
)
_KEY_CANDIDATES = """
SELECT sheet, unnest(candidates) AS key, generate_subscripts(candidates, 1) AS key_no
FROM (SELECT sheet, [['CONCAT'], ['ID'], ['PEDIMENTO COMPLETO', 'REFERENCE / TRAFICO'], ['MAWB', document, 'ETA']]
        AS candidates
    FROM (VALUES ('Track and Trace', 'DOC. DE TRANSPORTE'), ('T&T No Productivo', 'HAWB / BL')) s(sheet, document))"""
_CHOSEN_KEYS = f"""
SELECT sheet, arg_min(key, key_no) AS key
FROM ({_KEY_CANDIDATES})
JOIN (SELECT sheet, list(DISTINCT name) AS named FROM ({CONTRIBUTING_HEADERS}) GROUP BY sheet) USING (sheet)
JOIN (SELECT sheet, list_distinct(flatten(list(map_keys(cell_of)))) AS filled FROM ({RECORD_VALUES}) GROUP BY sheet)
    USING (sheet)
WHERE list_has_all(named, key) AND list_has_any(filled, key) GROUP BY sheet"""
_KEYED_RECORDS = keyed_records_sql(_CHOSEN_KEYS)

FIXED_KEY_RECORDS = keyed_records_sql(
    """SELECT * FROM (VALUES ('Track and Trace', ['CONCAT']),
        ('T&T No Productivo', ['PEDIMENTO COMPLETO', 'REFERENCE / TRAFICO'])) fixed(sheet, key)"""
)
IS_LATEST = """(row_key IS NULL
    OR row_number() OVER (PARTITION BY sheet, row_key ORDER BY modified_at DESC, file_name DESC, row_no DESC) = 1)"""

TRACKING_CONSOLIDATION = f"""
SELECT file_name, sheet, row_no, modified_at, row_key, fields FROM ({_KEYED_RECORDS}) QUALIFY {IS_LATEST}"""

TRACKING_CONSOLIDATION_SUMMARY = f"""
SELECT sheet, coalesce(array_to_string(any_value(key), ' + '), 'N/A') AS key_used,
    count(DISTINCT file_name) AS file_count, count(*) AS rows_read, count(*) FILTER (WHERE is_latest) AS rows_kept,
    count(*) - count(row_key) AS keyless_rows, count(*) FILTER (WHERE copies > 1) AS duplicate_rows,
    (SELECT count(DISTINCT name) FROM ({CONTRIBUTING_HEADERS}) h WHERE h.sheet = r.sheet) AS column_count
FROM (SELECT *, {IS_LATEST} AS is_latest, count(row_key) OVER (PARTITION BY sheet, row_key) AS copies FROM ({_KEYED_RECORDS})) r
GROUP BY sheet"""

TRACKING_DUPLICATE_REPORT = f"""
SELECT file_name, sheet, row_no, row_key, count(row_key) OVER (PARTITION BY sheet, row_key) AS copies,
    row_number() OVER (PARTITION BY sheet, row_key ORDER BY modified_at, file_name, row_no) AS copy_no,
    {IS_LATEST} AS kept, fields
FROM ({_KEYED_RECORDS}) QUALIFY copies > 1"""

TRACKING_CHANGE_HISTORY = f"""
WITH sightings AS (
    SELECT sheet, row_key, file_name, modified_at, nullif({_normalize_cell("'ESTATUS'")}, '') AS status,
        nullif({_normalize_cell("'ETA'")}, '') AS eta
    FROM ({_KEYED_RECORDS}) WHERE row_key IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet, row_key, file_name)),
changes AS (
    SELECT * FROM sightings WINDOW files AS (PARTITION BY sheet, row_key ORDER BY modified_at, file_name)
    QUALIFY row_number() OVER files = 1 OR status IS DISTINCT FROM lag(status) OVER files
        OR eta IS DISTINCT FROM lag(eta) OVER files)
SELECT sheet, row_key, CAST(row_number() OVER versions AS INTEGER) AS version_no, status, eta, file_name,
    modified_at AS valid_from, lead(modified_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY sheet, row_key ORDER BY modified_at, file_name)"""

TRACKING_ETA_ACCURACY = f"""
WITH promises AS (
    SELECT *, {_normalize_cell("'REFERENCE / TRAFICO'")} AS shipment, {parse_date("cell_of['ETA']")} AS eta
    FROM ({RECORD_VALUES})),
promised AS (
    SELECT shipment AS reference, first(eta ORDER BY modified_at, file_name, sheet, row_no) AS first_eta,
        last(eta ORDER BY modified_at, file_name, sheet, row_no) AS last_eta, count(DISTINCT eta) AS eta_count,
        (SELECT min(o.entered_on) FROM ({OPERATION_FACTS}) o WHERE {upper_trim("o.reference")} = shipment) AS entered_on
    FROM promises WHERE shipment <> '' AND eta IS NOT NULL GROUP BY shipment)
SELECT *, {days("first_eta", "entered_on")} AS slip_days FROM promised"""

_LINKED_RECORDS = """
SELECT x.id AS a, y.id AS b FROM links x JOIN links y USING (sheet, key_no, parts) UNION SELECT id, id FROM records"""

TRACKING_IDENTITY_GROUPS = f"""
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY modified_at, file_name, row_no, sheet) AS id FROM ({RECORD_VALUES})),
links AS (
    SELECT * FROM (SELECT id, sheet, key_no, {_KEY_PARTS} AS parts FROM records JOIN ({_KEY_CANDIDATES}) USING (sheet))
    WHERE NOT list_contains(parts, ''))
SELECT arg_max(file_name, id) AS file_name, sheet, arg_max(row_no, id) AS row_no,
    arg_min(records.file_name, id) AS first_file, arg_min(records.row_no, id) AS first_row_no,
    count(*) AS record_count, count(DISTINCT records.file_name) AS file_count
FROM records JOIN ({connected_components(_LINKED_RECORDS)}) ON node = id GROUP BY component, sheet"""
