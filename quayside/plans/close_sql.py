"""DuckDB SQL equivalent of ``close``. Requires the ``archive_members`` table."""

from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.plans.reconciliation_sql import REPAIRED_LEDGER
from quayside.plans.terms_sql import upper_trim, money_sum

MONTHLY_EXPENSE_CLOSE = f"""
SELECT period, ledger_rows, count(*) AS final_rows, count(*) FILTER (WHERE flagged) AS flagged_rows,
    count(*) FILTER (WHERE repaired) AS repaired_rows,
    count(DISTINCT nullif({upper_trim("reference")}, '')) AS reference_count, {money_sum("total")} AS total
FROM ({REPAIRED_LEDGER})
JOIN (SELECT period, count(*) AS ledger_rows FROM ({EXPENSE_LEDGER}) GROUP BY period) USING (period)
GROUP BY period, ledger_rows"""
