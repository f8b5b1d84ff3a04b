"""The monthly expense close pipeline, from extraction to delivery.

Each stage persists its output and reads only persisted data, so a close can be resumed from any
stage after a manual review or a failure. Decoded declarations and archives are also persisted, so
the next close with the same output folder decodes only new downloads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import FailedPeriodsError, MissingInputError
from quayside.functions.keys import normalized_key
from quayside.functions.money import sum_money
from quayside.operators.filters import ClientScope, DateRange, validate_periods
from quayside.plans import documents
from quayside.plans.ledger import (
    LEDGER_INPUTS,
    ledger_from_tables,
    get_ledger_operations,
    write_indexed_ledger,
)
from quayside.plans.paperwork_store import decode_new_files
from quayside.plans.reconciliation import (
    repair_from_archives,
    unify_ledger,
    write_repaired,
)
from quayside.session import run_concurrently
from quayside.sources.files import exists, require_path
from quayside.sources.sinks import (
    collect_periods,
    read_report,
    list_stored_periods,
    write_report,
    write_table,
)
from quayside.sources.tables import (
    SCHEMAS,
    literal_table,
    read_table,
    read_optional_table,
)
from quayside.sources.versions import VersionedTable
from quayside.workspace import new_shared_path

log = logging.getLogger(__name__)

EXTRACT, PORTAL, DECLARATIONS, UNIFY, REPAIR, DELIVER = range(1, 7)
STAGE_FOLDERS = {
    EXTRACT: "ledger",
    PORTAL: "portal",
    DECLARATIONS: "declarations",
    UNIFY: "unified",
    REPAIR: "repaired",
    DELIVER: "delivery",
}
STATUS_COLUMNS = "period string, completed boolean, error string"
# Maps each stage to the upstream stage whose ledger it requires.
REQUIRED_LEDGER_STAGE = {
    PORTAL: EXTRACT,
    DECLARATIONS: EXTRACT,
    UNIFY: EXTRACT,
    REPAIR: UNIFY,
    DELIVER: REPAIR,
}


@dataclass
class CloseResult:
    """The periods that completed every stage run, and the error message for each failed period."""

    completed: list[str]
    failed: dict[str, str] = field(default_factory=dict)

    def attempt(self, step: Callable[[Sequence[str]], object]) -> None:
        """Run a step on all remaining periods at once. If it fails, retry each period to isolate the failures."""
        if self.failed and not self.completed:
            return
        try:
            step(self.completed)
        except Exception as error:
            log.warning("a stage failed and is retried period by period: %s", error)
            for period in list(self.completed):
                try:
                    step([period])
                except Exception as period_error:
                    self.completed.remove(period)
                    self.failed[period] = (
                        f"{type(period_error).__name__}: {period_error}"
                    )


@dataclass(frozen=True)
class ExpenseClose:
    """An expense close that reads the tables in ``data_dir`` and writes each stage's result under ``output``."""

    spark: SparkSession
    data_dir: str
    output: str
    scope: ClientScope | None = None
    typed_path: str | None = None

    def run(
        self,
        periods: Sequence[str] | None = None,
        first_stage: int = EXTRACT,
        last_stage: int = DELIVER,
    ) -> CloseResult:
        """Run a range of stages for ``periods`` (all by default). Raises if the ledger to resume from is missing."""
        if not EXTRACT <= first_stage <= last_stage <= DELIVER:
            raise ValueError(
                f"stages run from {EXTRACT} to {DELIVER}, not from {first_stage} to {last_stage}"
            )
        result = CloseResult(self._periods_to_close(periods, first_stage))
        stages = range(first_stage, last_stage + 1)
        loaders = {
            EXTRACT: lambda: self._extract(result),
            PORTAL: self._load_portal,
            DECLARATIONS: self._load_declarations,
        }
        run_concurrently(*(load for stage, load in loaders.items() if stage in stages))
        if UNIFY in stages:
            result.attempt(self._unify)
        if REPAIR in stages:
            self._repair(result)
        if DELIVER in stages:
            result.attempt(
                lambda batch: write_indexed_ledger(
                    self._ledger(REPAIR, batch), self.folder(DELIVER), batch
                )
            )
        self._report(result, last_stage)
        return result

    def summary(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Summarize the extracted and delivered ledger lines for each period."""
        extracted = read_report(
            self.spark, self.folder(EXTRACT), "expense ledger", periods
        )
        delivered = read_report(
            self.spark, f"{self.folder(DELIVER)}/lines", "delivered ledger", periods
        )
        delivered_totals = delivered.groupBy("period").agg(
            F.count("*").alias("final_rows"),
            F.count_if("flagged").alias("flagged_rows"),
            F.count_if("repaired").alias("repaired_rows"),
            F.count_distinct(normalized_key("reference")).alias("reference_count"),
            sum_money("total").alias("total"),
        )
        return (
            extracted.groupBy("period")
            .agg(F.count("*").alias("ledger_rows"))
            .join(delivered_totals, "period")
        )

    def folder(self, stage: int) -> str:
        """Return the output path of a stage."""
        return f"{self.output}/{stage}_{STAGE_FOLDERS[stage]}"

    def _periods_to_close(
        self, periods: Sequence[str] | None, first_stage: int
    ) -> list[str]:
        if first_stage > EXTRACT:
            ledger_path = require_path(
                self.spark,
                self.folder(REQUIRED_LEDGER_STAGE[first_stage]),
                "the ledger to resume from",
            )
            periods = (
                list_stored_periods(self.spark, ledger_path)
                if periods is None
                else periods
            )
        elif periods is None:
            operations = read_table(
                self.spark, self.data_dir, "operations", LEDGER_INPUTS
            )
            periods = collect_periods(get_ledger_operations(operations, self.scope))
        return validate_periods(periods)

    def _report(self, result: CloseResult, last_stage: int) -> None:
        """Log each period's outcome and write it under ``status``."""
        log.info(
            "completed through stage %d: %s",
            last_stage,
            ", ".join(result.completed) or "no period",
        )
        for period, reason in result.failed.items():
            log.error("the close of %s failed: %s", period, reason)
        errors = dict.fromkeys(result.completed) | result.failed
        rows = [
            (period, error is None, error) for period, error in sorted(errors.items())
        ]
        write_table(
            literal_table(self.spark, STATUS_COLUMNS, rows),
            f"{self.output}/status/last_stage={last_stage}",
        )

    def _ledger(self, stage: int, periods: Sequence[str]) -> DataFrame:
        path = self.folder(stage)
        if missing_periods := set(periods) - set(list_stored_periods(self.spark, path)):
            raise MissingInputError(
                f"no ledger for {', '.join(sorted(missing_periods))} at {path}"
            )
        return read_report(self.spark, path, "ledger", periods)

    def _extract(self, result: CloseResult) -> None:
        def extract_periods(periods: Sequence[str]) -> None:
            dates = DateRange.of_periods(*periods) if periods else None
            ledger = ledger_from_tables(
                self.spark, self.data_dir, self.scope, dates, self.typed_path
            )
            write_report(
                ledger.filter(F.col("period").isin(*periods)),
                self.folder(EXTRACT),
                periods,
            )

        result.attempt(extract_periods)

    def _load_portal(self) -> None:
        documents.portal_invoice_load(
            self.spark, self.data_dir, output=self.folder(PORTAL)
        )

    def _load_declarations(self) -> None:
        def parse_pages(pages: DataFrame) -> DataFrame:
            return documents.extract_declarations(documents.assemble_documents(pages))

        write_table(
            self._decoded("declaration_pages", "file_name", parse_pages),
            self.folder(DECLARATIONS),
        )

    def _decoded(
        self, table: str, file_name_col: str, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        store = VersionedTable(self.spark, f"{self.output}/decoded/{table}")
        return decode_new_files(
            store,
            read_optional_table(self.spark, self.data_dir, table),
            file_name_col,
            decode,
        )

    def _unify(self, periods: Sequence[str]) -> None:
        spark = self.spark
        if exists(spark, accepted_path := f"{self.folder(PORTAL)}/accepted"):
            portal = spark.read.parquet(accepted_path)
        else:
            portal = documents.clean_portal(
                literal_table(spark, SCHEMAS["portal_invoices"])
            )
        if exists(spark, self.folder(DECLARATIONS)):
            declarations = spark.read.parquet(self.folder(DECLARATIONS))
        else:
            declarations = documents.extract_declarations(
                literal_table(spark, SCHEMAS["declaration_pages"])
            )
        write_report(
            unify_ledger(self._ledger(EXTRACT, periods), portal, declarations),
            self.folder(UNIFY),
            periods,
        )

    def _repair(self, result: CloseResult) -> None:
        decoded = self._decoded(
            "invoice_archives", "archive_name", documents.read_bills
        )
        bills = documents.report_corrupt_archives(decoded, self.output)

        def repair_periods(periods: Sequence[str]) -> None:
            lines = repair_from_archives(
                self._ledger(UNIFY, periods), bills, by_period=True
            )
            write_repaired(lines, self.folder(REPAIR), periods, by_period=True)

        result.attempt(repair_periods)


def monthly_expense_close(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] | None = None,
    first_stage: int = EXTRACT,
    scope: ClientScope | None = None,
    typed_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Close some or all months, starting from any stage, and summarize the delivered ledgers.

    Ingestion and reconciliation run separately, as they do when the downloads are manually reviewed in
    between. If any months fail, ``FailedPeriodsError`` is raised after the others are delivered.
    ``typed_path`` is the output of ``operations_typed_load``; only the selected months are read from it.
    """
    close = ExpenseClose(
        spark,
        data_dir,
        output or new_shared_path(spark, "expense-close"),
        scope,
        typed_path,
    )
    failed: dict[str, str] = {}
    for first, last in (
        (first_stage, DECLARATIONS),
        (max(first_stage, UNIFY), DELIVER),
    ):
        if first <= last and (periods or not failed):
            result = close.run(periods, first, last)
            periods = result.completed
            failed = failed | result.failed
    if failed:
        raise FailedPeriodsError(failed)
    return close.summary(periods)
