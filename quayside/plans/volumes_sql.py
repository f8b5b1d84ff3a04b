"""DuckDB SQL equivalents of the ``volumes`` plans."""

from quayside.plans.operation_reports_sql import OPERATION_TIMES_REPORT
from quayside.plans.terms_sql import period, two_month_span, trim_spaces

_MEMBERS = {"client": trim_spaces("client"), "branch": "branch", "family": "family"}
_GRAINS = {
    "month": "period",
    "span": two_month_span("paid_on"),
    "year": period("date_trunc('year', paid_on)"),
}

EXACT_REFERENCE_VOLUMES = f"WITH facts AS MATERIALIZED ({OPERATION_TIMES_REPORT})" + " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {member} AS member, '{grain}' AS grain, {first_period} AS first_period,
        count(DISTINCT reference) AS reference_count FROM facts WHERE {member} IS NOT NULL GROUP BY 2, 4"""
    for dimension, member in _MEMBERS.items()
    for grain, first_period in _GRAINS.items()
)

_MONTHLY_OCCURRENCES = " UNION ".join(
    f"""SELECT '{dimension}' AS dimension, {member} AS member, date_trunc('month', paid_on) AS seen_in, reference
        FROM facts WHERE {member} IS NOT NULL"""
    for dimension, member in _MEMBERS.items()
)

ROLLING_REFERENCE_VOLUMES = f"""
WITH facts AS MATERIALIZED ({OPERATION_TIMES_REPORT}), sightings AS MATERIALIZED ({_MONTHLY_OCCURRENCES})
SELECT dimension, member, {period("shown")} AS period,
    count(DISTINCT reference) FILTER (WHERE seen_in = shown) AS reference_count,
    count(DISTINCT reference) - count(DISTINCT reference) FILTER (WHERE seen_in < shown) AS first_seen_count,
    count(DISTINCT reference) FILTER (WHERE seen_in + INTERVAL 12 MONTH > shown) AS trailing_count,
    count(DISTINCT reference) FILTER (WHERE year(seen_in) = year(shown)) AS year_to_date_count
FROM (SELECT DISTINCT dimension, member, seen_in AS shown FROM sightings) JOIN sightings USING (dimension, member)
WHERE seen_in <= shown GROUP BY 1, 2, 3"""
