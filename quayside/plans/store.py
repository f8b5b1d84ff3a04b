"""Read the typed store with partition pruning, so a monthly report scans only the data it needs.

Months are selected by filtering the calendar and joining it to the stored tables. Spark evaluates the filter
first and reads only the matching partitions (dynamic partition pruning). The four billing tables are
bucketed identically by invoice, so the ledger joins need no shuffle.

Operations are partitioned by month. Payments, invoice headers and stamps are partitioned by ``shelf``, based on
their invoice's first month. The few invoices that span months go in separate partitions, so a later month does
not have to scan all of an earlier one. The calendar lists the ``shelf`` partitions that each month needs.

To limit skew, a large invoice is salted into a grid whose ``cell`` values fall in different buckets. Each operation
is assigned to a grid row and replicated across it; each payment and stamp is assigned to a grid column and
replicated likewise. Each operation therefore joins each bill in exactly one cell. Headers are replicated to
every cell. Rows with ``copy_no`` 0 are the originals; the rest are replicas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import all_of
from quayside.operators.filters import ClientScope, validate_periods
from quayside.plans import ledger
from quayside.sources.bundles import REVISION, current_folder
from quayside.sources.files import require_path
from quayside.sources.sinks import collect_periods, write_report
from quayside.sources.warehouse import open_table
from quayside.workspace import new_shared_path

BITMAP_KEY = ("invoice", "cell")
PAID_OPERATIONS = "paid_operations"
PAID_CALENDAR = "paid_calendar"
BILLING_CALENDAR = "billing_calendar"


def build_month_filter(
    periods: Sequence[str] = (),
    spans: Sequence[str] = (),
    publish_on: date | None = None,
) -> Column:
    """Build a calendar filter on months, two-month spans or publication date. By default, match all months."""
    filter_values = {
        "period": validate_periods(periods),
        "span": validate_periods(spans),
        "publish_on": publish_on and [publish_on],
    }
    return all_of(
        F.col(name).isin(values) for name, values in filter_values.items() if values
    )


@dataclass(frozen=True)
class Store:
    """Reader for one store revision. ``month_filter`` is always a predicate on the columns of ``period_calendar``."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, revision: int | None = None) -> Store:
        """Open a revision, by default the current one. Reads are isolated from loads that finish later."""
        if revision is None:
            return cls(spark, current_folder(spark, path, "a store"))
        return cls(
            spark,
            require_path(
                spark,
                f"{path}/{REVISION}{revision}",
                f"revision {revision} of the store",
            ),
        )

    def table(self, name: str) -> DataFrame:
        """Read a full partitioned table, including replicated rows."""
        return open_table(self.spark, f"{self.folder}/{name}")

    def plain(self, name: str) -> DataFrame:
        """Read an unpartitioned table: a calendar, the rules, the load metrics or a quarantine table."""
        return self.spark.read.parquet(
            require_path(self.spark, f"{self.folder}/{name}", name)
        )

    def periods(self, calendar: str, month_filter: Column) -> list[str]:
        """Return the selected months that have operations in the given calendar."""
        return collect_periods(self.plain(calendar).filter(month_filter))

    def paid_operations(self, month_filter: Column) -> DataFrame:
        """Return operations whose duties were paid in the selected months, with the best available goods descriptions."""
        return _filter_partitions(
            self.table(PAID_OPERATIONS),
            self.plain(PAID_CALENDAR).filter(month_filter).select("period"),
        )

    def ledger(
        self, month_filter: Column, scope: ClientScope | None = None
    ) -> DataFrame:
        """The expense ledger of the operations invoiced in the chosen months, without a shuffle."""
        selected_months = self.plain(BILLING_CALENDAR).filter(month_filter)
        join_keys = list(BITMAP_KEY)
        bill_partitions = selected_months.select(F.explode("shelves").alias("shelf"))
        payments, headers, stamps = (
            _filter_partitions(self.table(name), bill_partitions).hint("merge")
            for name in ledger.BILL_TABLES
        )
        operations = ledger.get_ledger_operations(
            _filter_partitions(
                self.table("operations"), selected_months.select("period")
            ),
            scope,
        )

        shipments = operations.select(
            *join_keys, "period", "operation_id", *ledger.SHIPMENT_COLUMNS
        )
        expenses = ledger.to_expense_lines(
            shipments.join(ledger.select_vendor_bills(payments, *join_keys), join_keys)
        )

        with_headers = operations.join(
            headers.select(*join_keys, "invoice_id", "stamp_count"), join_keys, "left"
        )
        stamps = stamps.select(
            *(
                F.col(name).alias(f"stamp_{name}")
                for name in (*join_keys, "invoice_id")
            ),
            "uuid",
        )
        keys_match = all_of(F.col(name) == F.col(f"stamp_{name}") for name in join_keys)
        # Use between: an equality would become a third join key, and Spark would shuffle both sides by all three.
        header_matches = F.col("stamp_invoice_id").between(
            F.col("invoice_id"), F.col("invoice_id")
        )
        is_unstamped_original = (F.col("copy_no") == 0) & F.isnull("stamp_count")
        fees = with_headers.join(stamps, keys_match & header_matches, "left").filter(
            F.isnotnull("stamp_cell") | is_unstamped_original
        )
        return ledger.union_expenses_and_fees(expenses, ledger.to_fee_lines(fees))


def _filter_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter to the given partitions. The list comes from a calendar, so it is safe to broadcast at any data volume."""
    return df.join(F.broadcast(partitions), partitions.columns, "left_semi")


def ledger_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = (),
    spans: Sequence[str] = (),
    scope: ClientScope | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ledger for the selected months (all by default) from a store created by ``checked_billing_load``."""
    lines = Store.open(spark, data_dir).ledger(
        build_month_filter(periods, spans), scope
    )
    return write_report(
        lines,
        output or new_shared_path(spark, "ledger"),
        periods,
        sort_by=ledger.LEDGER_ORDER,
    )
