"""Shared DuckDB expressions for the broker's core business definitions, used by the ``*_sql`` modules.

Those modules share no code with the Spark jobs and favour simplicity over performance, so they
serve as an independent reference implementation.
"""

CUTOFF_DATE = "DATE '2026-08-31'"
# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def trim_spaces(text: str) -> str:
    return f"trim({text}, ' ')"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def upper_trim(text: str) -> str:
    return f"upper({trim_spaces(text)})"


def is_blank(text: str) -> str:
    return f"(coalesce({trim_spaces(text)}, '') = '')"


def is_missing(text: str) -> str:
    return f"(coalesce({upper_trim(text)}, '') IN ('', 'S/D', 'NAN', 'NONE'))"


def null_if_blank(text: str) -> str:
    return f"CASE WHEN NOT {is_blank(text)} THEN {text} END"


def parse_date(text: str) -> str:
    date_text = f"split_part({trim_spaces(text)}, ' ', 1)"
    return rf"""CAST(CASE
        WHEN regexp_full_match({date_text}, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime({date_text}, '%d/%m/%Y')
        WHEN regexp_full_match({date_text}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({date_text}, '%Y-%m-%d') END AS DATE)"""


def period(date: str) -> str:
    return f"strftime({date}, '%Y-%m')"


def two_month_span(date: str) -> str:
    return period(f"make_date(year({date}), (month({date}) - 1) // 2 * 2 + 1, 1)")


def days(start: str, end: str) -> str:
    return f"CAST(date_diff('day', {start}, {end}) AS INTEGER)"


def count_weekdays(start: str, end: str) -> str:
    """Count weekdays from ``start`` to ``end`` inclusive by enumerating each day.

    If ``end`` precedes ``start``, the result is the negated count of weekdays strictly between them.
    """

    def count_from(first_day: str, num_days: str) -> str:
        return f"len(list_filter(range({num_days}), lambda n: (isodow({first_day}) - 1 + n) % 7 < 5))"

    return f"""CAST(CASE
        WHEN {end} >= {start} THEN {count_from(start, days(start, end) + " + 1")}
        WHEN {end} < {start} THEN -{count_from(f"{end} + 1", days(end, start) + " - 1")} END AS INTEGER)"""


def money_sum(amount: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS DECIMAL(28, 2))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Divide two integers and round to the nearest integer, with ties to even (banker's rounding)."""
    numerator = f"abs(CAST({dividend} AS HUGEINT))"
    denominator = f"nullif(abs(CAST({divisor} AS HUGEINT)), 0)"
    half_up = f"((2 * {numerator} + {denominator}) // (2 * {denominator}))"
    is_tie = f"2 * ({numerator} % {denominator}) = {denominator}"
    return f"CAST(sign({dividend}) * sign({divisor}) * ({half_up} - if({is_tie}, {half_up} % 2, 0)) AS BIGINT)"


def rule_matches(alias: str) -> str:
    field_value = f"CASE rule.field WHEN 'goods' THEN {alias}.goods WHEN 'operation_type' THEN {alias}.operation_type END"
    return f"lower({field_value}) LIKE lower(rule.pattern)"


def first_matching_rule(rule_set: str, alias: str, column: str = "label") -> str:
    return f"""(SELECT arg_min(rule.{column}, rule.priority) FROM label_rules rule
        WHERE rule.rule_set = '{rule_set}' AND {rule_matches(alias)})"""


def connected_components(edges: str) -> str:
    """Build a query for ``(node, component)`` from symmetric ``(a, b)`` edges with a self-loop on every node."""
    return f"""WITH RECURSIVE edges AS ({edges}), reach(node, other) AS (
            SELECT a, b FROM edges UNION SELECT node, b FROM reach JOIN edges ON other = a)
        SELECT node, min(other) AS component FROM reach GROUP BY node"""


OPERATION_FACTS = f"""
SELECT *,
    coalesce({upper_trim("branch")} = 'CORRESPONSALIAS', false) AS correspondent,
    CASE WHEN correspondent THEN partner_pay_date ELSE pay_date END AS paid_on,
    {period("paid_on")} AS period,
    {two_month_span("paid_on")} AS span,
    {parse_date("entry_date")} AS entered_on,
    {parse_date("declaration_pay_date")} AS declared_on,
    {parse_date("delivery_date")} AS delivered_on,
    {parse_date("billing_receipt_date")} AS received_on,
    {parse_date("invoice_date")} AS invoiced_on,
    {parse_date("stamp_date")} AS stamped_on,
    CAST(coalesce(list_sum([duty, surcharge, processing_fee, vat, prevalidation, prevalidation_vat]), 0)
        AS DECIMAL(28, 2)) AS taxes,
    CASE WHEN taxes BETWEEN 1 AND 24999 THEN 'FINANCIADO' WHEN taxes >= 25000 THEN 'PECE'
        ELSE 'SIN CLASIFICAR' END AS funding_tier,
    left(declaration_code, 1) IN ('R', 'r') AS amended,
    concat(left({upper_trim("invoice_series")}, 1), {upper_trim("invoice_folio")}) AS invoice_number,
    CASE WHEN NOT {is_blank("invoice_folio")} THEN invoice_number END AS invoice
FROM operations"""
