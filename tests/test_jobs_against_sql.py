"""Check every job with an exact result against its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import JOBS
from quayside.plans import (
    activity_sql,
    balances_sql,
    billing_load_sql,
    clearance_sql,
    close_sql,
    deliveries_sql,
    documents_sql,
    expense_audits_sql,
    goods_sql,
    goods_upkeep_sql,
    incremental_sql,
    kpis_sql,
    layout_sql,
    ledger_sql,
    operation_reports_sql,
    publishing_sql,
    receivables_sql,
    reconciliation_sql,
    spend_sql,
    tracking_sheets_sql,
    tracking_sql,
    volumes_sql,
)
from quayside.session import MIN_SPLIT_ROWS_SETTING
from quayside.workspace import materialize
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_equals_sql

# Simulate large inputs: disable automatic broadcast joins and force groups to be split.
# The time zone is one whose DST transitions skip midnight.
LARGE_INPUT_SETTINGS = {
    MIN_SPLIT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Santiago",
}

SQL_BY_JOB = {
    "clearance_lead_times": clearance_sql.CLEARANCE_LEAD_TIMES,
    "lead_time_bands": clearance_sql.LEAD_TIME_BANDS,
    "operation_status": clearance_sql.OPERATION_STATUS,
    "operations_typed_load": clearance_sql.OPERATIONS_TYPED_LOAD,
    "goods_descriptions": goods_sql.GOODS_DESCRIPTIONS,
    "goods_classification": goods_sql.GOODS_CLASSIFICATION,
    "operation_times_report": operation_reports_sql.OPERATION_TIMES_REPORT,
    "correspondent_operations_report": operation_reports_sql.CORRESPONDENT_OPERATIONS_REPORT,
    "packaging_breakdown": layout_sql.PACKAGING_BREAKDOWN,
    "customs_layout_report": layout_sql.CUSTOMS_LAYOUT_REPORT,
    "container_report": layout_sql.CONTAINER_REPORT,
    "period_calendar": publishing_sql.PERIOD_CALENDAR,
    "layout_restatements": publishing_sql.LAYOUT_RESTATEMENTS,
    "kpi_pack": kpis_sql.KPI_PACK,
    "port_volumes": kpis_sql.PORT_VOLUMES,
    "client_branch_pivot": kpis_sql.CLIENT_BRANCH_PIVOT,
    "entity_month_pivot": kpis_sql.ENTITY_MONTH_PIVOT,
    "top_families": kpis_sql.TOP_FAMILIES,
    "delay_reason_counts": kpis_sql.DELAY_REASON_COUNTS,
    "delay_reason_crosstab": kpis_sql.DELAY_REASON_CROSSTAB,
    "on_time_rate": kpis_sql.ON_TIME_RATE,
    "delayed_by_product": kpis_sql.DELAYED_BY_PRODUCT,
    "delayed_references": kpis_sql.DELAYED_REFERENCES,
    "entry_to_payment_summary": activity_sql.ENTRY_TO_PAYMENT_SUMMARY,
    "duty_funding_summary": activity_sql.DUTY_FUNDING_SUMMARY,
    "repeated_declarations": activity_sql.REPEATED_DECLARATIONS,
    "open_shipments_daily": activity_sql.OPEN_SHIPMENTS_DAILY,
    "tariff_code_usage": activity_sql.TARIFF_CODE_USAGE,
    "linked_shipment_groups": activity_sql.LINKED_SHIPMENT_GROUPS,
    "account_statement": receivables_sql.ACCOUNT_STATEMENT,
    "account_statement_summary": receivables_sql.ACCOUNT_STATEMENT_SUMMARY,
    "billable_invoices": receivables_sql.BILLABLE_INVOICES,
    "receivables_aging_buckets": receivables_sql.RECEIVABLES_AGING_BUCKETS,
    "unbilled_deliveries": receivables_sql.UNBILLED_DELIVERIES,
    "client_group_review": kpis_sql.CLIENT_GROUP_REVIEW,
    "receivables_month_end_history": balances_sql.RECEIVABLES_MONTH_END_HISTORY,
    "client_payment_behaviour": balances_sql.CLIENT_PAYMENT_BEHAVIOUR,
    "client_statement_delivery": deliveries_sql.CLIENT_STATEMENT_DELIVERY,
    "customs_reports_delivery": deliveries_sql.CUSTOMS_REPORTS_DELIVERY,
    "agency_fee_lines": ledger_sql.AGENCY_FEE_LINES,
    "expense_ledger": ledger_sql.EXPENSE_LEDGER,
    "scoped_ledger_extract": ledger_sql.SCOPED_LEDGER_EXTRACT,
    "ledger_split_by_reference": ledger_sql.LEDGER_SPLIT_BY_REFERENCE,
    "ledger_sorted_export": ledger_sql.LEDGER_SORTED_EXPORT,
    "document_worklist": documents_sql.DOCUMENT_WORKLIST,
    "portal_invoice_load": documents_sql.PORTAL_INVOICE_LOAD,
    "declaration_table": documents_sql.DECLARATION_TABLE,
    "archive_member_scan": "FROM archive_members",
    "archive_invoice_fields": documents_sql.ARCHIVE_INVOICE_FIELDS,
    "unified_ledger": reconciliation_sql.UNIFIED_LEDGER,
    "repaired_ledger": reconciliation_sql.REPAIRED_LEDGER,
    "ledger_gap_report": reconciliation_sql.LEDGER_GAP_REPORT,
    "checked_billing_load": billing_load_sql.CHECKED_BILLING_LOAD,
    "stored_expense_ledger": ledger_sql.EXPENSE_LEDGER,
    "exact_reference_volumes": volumes_sql.EXACT_REFERENCE_VOLUMES,
    "rolling_reference_volumes": volumes_sql.ROLLING_REFERENCE_VOLUMES,
    "monthly_expense_close": close_sql.MONTHLY_EXPENSE_CLOSE,
    "portal_match_audit": expense_audits_sql.PORTAL_MATCH_AUDIT,
    "declaration_crosscheck": expense_audits_sql.DECLARATION_CROSSCHECK,
    "missing_documents": expense_audits_sql.MISSING_DOCUMENTS,
    "invoice_expense_reconciliation": expense_audits_sql.INVOICE_EXPENSE_RECONCILIATION,
    "duplicate_expenses": expense_audits_sql.DUPLICATE_EXPENSES,
    "expense_outliers": expense_audits_sql.EXPENSE_OUTLIERS,
    "shipment_landed_cost": spend_sql.SHIPMENT_LANDED_COST,
    "top_vendors_by_client": spend_sql.TOP_VENDORS_BY_CLIENT,
    "vendor_spelling_groups": spend_sql.VENDOR_SPELLING_GROUPS,
    "client_scorecard": spend_sql.CLIENT_SCORECARD,
    "snapshot_manifest": tracking_sheets_sql.SNAPSHOT_MANIFEST,
    "tracking_sheet_records": tracking_sheets_sql.TRACKING_SHEET_RECORDS,
    "tracking_sheet_problems": tracking_sheets_sql.TRACKING_SHEET_PROBLEMS,
    "tracking_column_drift": tracking_sheets_sql.TRACKING_COLUMN_DRIFT,
    "tracking_standard_columns": tracking_sheets_sql.TRACKING_STANDARD_COLUMNS,
    "tracking_consolidation": tracking_sql.TRACKING_CONSOLIDATION,
    "tracking_consolidation_summary": tracking_sql.TRACKING_CONSOLIDATION_SUMMARY,
    "tracking_duplicate_report": tracking_sql.TRACKING_DUPLICATE_REPORT,
    "tracking_change_history": tracking_sql.TRACKING_CHANGE_HISTORY,
    "tracking_eta_accuracy": tracking_sql.TRACKING_ETA_ACCURACY,
    "tracking_identity_groups": tracking_sql.TRACKING_IDENTITY_GROUPS,
    "rule_hit_audit": goods_upkeep_sql.RULE_HIT_AUDIT,
    "catalog_conflicts": goods_upkeep_sql.CATALOG_CONFLICTS,
    "unclassified_goods_backlog": goods_upkeep_sql.UNCLASSIFIED_GOODS_BACKLOG,
    "misspelled_goods_matches": goods_upkeep_sql.MISSPELLED_GOODS_MATCHES,
    "late_rows_period_refresh": incremental_sql.LATE_ROWS_PERIOD_REFRESH,
    "tracking_upsert": incremental_sql.TRACKING_UPSERT,
    "rule_change_reclassification": incremental_sql.RULE_CHANGE_RECLASSIFICATION,
}


@pytest.fixture(scope="module")
def inputs(
    spark, small_tables, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    """Return the Spark session and data directory for each kind of input."""
    large_input_session = spark.newSession()
    for setting, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(setting, value)
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return {
        "samples": (spark, small_tables),
        "awkward rows as if large": (large_input_session, edge_case_dir),
    }


@pytest.fixture(scope="module")
def runs(request, inputs):
    """Run the selected cases concurrently, since each is too small to use all cores."""

    def run_job(name: str, kind: str) -> DataFrame:
        return materialize(JOBS[name](*inputs[kind]))

    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_a_job_equals_its_statement
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["kind"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("kind", ["samples", "awkward rows as if large"])
def test_a_job_equals_its_statement(inputs, runs, kind, name):
    _, data_dir = inputs[kind]
    assert_equals_sql(runs[name, kind].result(), data_dir, SQL_BY_JOB[name])


def test_only_approximate_model_search_and_stateful_jobs_lack_reference_sql():
    assert JOBS.keys() - SQL_BY_JOB.keys() == {
        "approx_lead_time_percentiles",
        "approx_reference_volumes",
        "frequent_goods",
        "goods_class_model",
        "delay_risk_model",
        "delivery_days_model",
        "copy_database",
        "ingest_workbook_folder",
        "add_operations",
        "add_tracking_files",
        "publish_monthly_layout",
        "load_report_store",
        "refresh_store",
        "compact_store",
        "update_monthly_reports",
        "restate_ledger",
        "ledger_from_store",
        "publish_monthly_reports",
        "index_archive_tree",
        "portal_bill_assignment",
    }
