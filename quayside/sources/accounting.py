"""Load reconciliation: verify from write-time metrics that no rows or amounts were lost or added.

Row counts and amounts are observed as each table is written, so no extra scan is needed. They must be
observed in the write stage: Spark counts each task of that stage once, whereas an upstream stage is
recomputed and double-counted when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.errors import LoadReconciliationError
from quayside.functions.money import MONEY_TOTAL, sum_money
from quayside.sources.sinks import write_table
from quayside.sources.tables import literal_table

READ, STORED, SET_ASIDE = FLOWS = ("read", "stored", "set_aside")


class FlowMetrics(NamedTuple):
    """Row count and total amount of a flow."""

    rows: int
    amount: Decimal


class LoadAudit:
    """Collects metrics for the three ``FLOWS`` of one source. ``amount`` names its monetary column, if any."""

    def __init__(self, amount: str | None = None):
        self.amount = F.col(amount) if amount else F.lit(0)
        self._observations = {flow: Observation() for flow in FLOWS}

    def watch(
        self, flow: str, rows: DataFrame, counted: Column | None = None
    ) -> DataFrame:
        """Observe the flow's metrics on the rows matching ``counted`` (default: all). Call just before writing."""
        counted = F.lit(True) if counted is None else counted
        metrics = F.count_if(counted).alias("rows"), sum_money(
            self.amount, counted
        ).alias("amount")
        return rows.observe(self._observations[flow], *metrics)

    def take_stock(self, flow: str, rows: DataFrame) -> None:
        """Collect metrics with a no-op write for rows that are not written as is. Reads only the amount column."""
        self.watch(flow, rows.select(self.amount)).write.save(
            format="noop", mode="append"
        )

    def tally(self, flow: str) -> FlowMetrics:
        """Return the metrics of a flow whose write has completed."""
        return FlowMetrics(**self._observations[flow].get)

    def unaccounted(self) -> FlowMetrics:
        """Return the discrepancy in each metric: read minus stored minus excluded."""
        return FlowMetrics(
            *(
                read - stored - excluded
                for read, stored, excluded in zip(*map(self.tally, FLOWS))
            )
        )


def reconcile_load_audits(
    spark: SparkSession, audits: Mapping[str, LoadAudit], path: str
) -> None:
    """Write each source's metrics, then raise ``LoadReconciliationError`` if any do not reconcile."""
    columns = ", ".join(
        f"rows_{flow} bigint, amount_{flow} {MONEY_TOTAL}" for flow in FLOWS
    )
    rows = [
        (source, *(metric for flow in FLOWS for metric in audit.tally(flow)))
        for source, audit in audits.items()
    ]
    write_table(
        literal_table(spark, f"source string, {columns}", rows).coalesce(1), path
    )
    if discrepancies := {
        source: audit.unaccounted()
        for source, audit in audits.items()
        if any(audit.unaccounted())
    }:
        raise LoadReconciliationError(discrepancies, path)
