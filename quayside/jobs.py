"""Registry of batch jobs, keyed by name. Each takes ``(spark, data_dir)`` and keyword options."""

from quayside.models import arrival, goods_class
from quayside.plans import (
    activity,
    balances,
    bill_assignment,
    billing_load,
    clearance,
    close,
    deliveries,
    document_index,
    documents,
    expense_audits,
    goods,
    goods_upkeep,
    incremental,
    kpis,
    layout,
    ledger,
    monthly_reports,
    operation_reports,
    publishing,
    receivables,
    reconciliation,
    spend,
    store,
    store_changes,
    store_refresh,
    tracking,
    tracking_sheets,
    volumes,
)
from quayside.sources import database

JOBS = {
    job.__name__: job
    for job in (
        database.copy_database,
        clearance.clearance_lead_times,
        clearance.lead_time_bands,
        clearance.operation_status,
        clearance.operations_typed_load,
        goods.goods_descriptions,
        goods.goods_classification,
        operation_reports.operation_times_report,
        operation_reports.correspondent_operations_report,
        layout.packaging_breakdown,
        layout.customs_layout_report,
        layout.container_report,
        publishing.publish_monthly_layout,
        publishing.period_calendar,
        publishing.layout_restatements,
        billing_load.checked_billing_load,
        billing_load.stored_expense_ledger,
        store.ledger_from_store,
        monthly_reports.load_report_store,
        store_refresh.refresh_store,
        store_refresh.compact_store,
        monthly_reports.publish_monthly_reports,
        store_changes.update_monthly_reports,
        store_changes.restate_ledger,
        kpis.kpi_pack,
        kpis.client_group_review,
        kpis.port_volumes,
        kpis.client_branch_pivot,
        kpis.entity_month_pivot,
        kpis.top_families,
        kpis.delay_reason_counts,
        kpis.delay_reason_crosstab,
        kpis.on_time_rate,
        kpis.delayed_by_product,
        kpis.delayed_references,
        volumes.exact_reference_volumes,
        volumes.rolling_reference_volumes,
        activity.entry_to_payment_summary,
        activity.duty_funding_summary,
        activity.repeated_declarations,
        activity.open_shipments_daily,
        activity.tariff_code_usage,
        activity.linked_shipment_groups,
        activity.approx_reference_volumes,
        activity.approx_lead_time_percentiles,
        receivables.account_statement,
        receivables.account_statement_summary,
        receivables.billable_invoices,
        receivables.receivables_aging_buckets,
        receivables.unbilled_deliveries,
        balances.receivables_month_end_history,
        balances.client_payment_behaviour,
        deliveries.client_statement_delivery,
        deliveries.customs_reports_delivery,
        ledger.agency_fee_lines,
        ledger.expense_ledger,
        ledger.scoped_ledger_extract,
        ledger.ledger_split_by_reference,
        ledger.ledger_sorted_export,
        documents.document_worklist,
        documents.portal_invoice_load,
        documents.declaration_table,
        documents.archive_member_scan,
        documents.archive_invoice_fields,
        document_index.index_archive_tree,
        bill_assignment.portal_bill_assignment,
        reconciliation.unified_ledger,
        reconciliation.repaired_ledger,
        reconciliation.ledger_gap_report,
        close.monthly_expense_close,
        expense_audits.portal_match_audit,
        expense_audits.declaration_crosscheck,
        expense_audits.missing_documents,
        expense_audits.invoice_expense_reconciliation,
        expense_audits.duplicate_expenses,
        expense_audits.expense_outliers,
        spend.shipment_landed_cost,
        spend.top_vendors_by_client,
        spend.vendor_spelling_groups,
        spend.client_scorecard,
        tracking_sheets.ingest_workbook_folder,
        tracking_sheets.snapshot_manifest,
        tracking_sheets.tracking_sheet_records,
        tracking_sheets.tracking_sheet_problems,
        tracking_sheets.tracking_column_drift,
        tracking_sheets.tracking_standard_columns,
        tracking.tracking_consolidation,
        tracking.tracking_consolidation_summary,
        tracking.tracking_duplicate_report,
        tracking.tracking_change_history,
        tracking.tracking_eta_accuracy,
        tracking.tracking_identity_groups,
        goods_upkeep.rule_hit_audit,
        goods_upkeep.catalog_conflicts,
        goods_upkeep.unclassified_goods_backlog,
        goods_upkeep.misspelled_goods_matches,
        goods_upkeep.frequent_goods,
        incremental.add_operations,
        incremental.add_tracking_files,
        incremental.late_rows_period_refresh,
        incremental.tracking_upsert,
        incremental.rule_change_reclassification,
        goods_class.goods_class_model,
        arrival.delay_risk_model,
        arrival.delivery_days_model,
    )
}
