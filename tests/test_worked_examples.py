"""Edge-case tests for audit and summary jobs, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.jobs import JOBS
from tests.builders import make_sheet_rows, write_tables
from tests.comparison import assert_same_rows

SHEET_NAME = "Track and Trace"
COMPLETION_DATES = {"delivery_date": "5/3/2026", "invoice_date": "6/3/2026"}


@pytest.fixture
def run(spark, tmp_path):
    """Write the given tables to a temporary data folder and run the named job on it."""
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables)
    )


def rows(columns: str, *values: tuple, **shared) -> list[dict]:
    return [shared | dict(zip(columns.split(), row, strict=True)) for row in values]


def test_portal_match_requires_exact_amounts_and_flags_duplicates_as_ambiguous(run):
    billed_operation = {
        "branch": "CORRESPONSALIAS",
        "reference": "mns1",
        "invoice_folio": "1",
        "invoice_date": "5/3/2026",
    }
    result = run(
        "portal_match_audit",
        operations=[billed_operation],
        payments=rows(
            "total",
            (10,),
            (20,),
            (20,),
            (None,),
            invoice_key="1",
            vendor="V",
            concept="C",
        ),
        portal_invoices=rows(
            "amount",
            ("10.01",),
            ("$20",),
            ("20.00",),
            ("20",),
            ("0",),
            ("junk",),
            reference="MNS1",
        ),
    )
    expected = [
        (0, 1, 1, "matched", 0),
        (10, 1, 0, "ledger_only", 0),
        (Decimal("10.01"), 0, 1, "portal_only", 0),
        (20, 2, 3, "ambiguous", 4),
    ]
    assert_same_rows(result, [("MNS1", *row) for row in expected])


def test_declaration_mismatch_takes_precedence_over_incomplete_status(run):
    pages = rows(
        "file_name text",
        ("LT1_a.pdf", "PEDIMENTO: 5001094 PAGO: 02/03/2026 IMPORTE PAGADO: $ 1,000.50"),
        ("LT1_b.pdf", "PEDIMENTO: 5001094 PAGO: 01/03/2026"),
        ("LT1_c.pdf", "PEDIMENTO: 5001094 IMPORTE PAGADO: $ 1,000.50"),
        ("LT1_d.pdf", "PAGO: 02/03/2026"),
        page_no=1,
    )
    shipment = {
        "reference": "lt/1",
        "declaration_no": "25 240 5001094",
        "pay_date": "2026-03-02",
    }
    operations = rows("duty", (1000.5,), (1,), **shipment)
    result = run(
        "declaration_crosscheck", declaration_pages=pages, operations=operations
    )
    expected = [
        (1, 0, 0, "agrees"),
        (1, None, -1, "differs"),
        (1, 0, None, "incomplete"),
    ]
    expected += [(None, None, None, "no_operation")]
    assert_same_rows(
        result, [(page["file_name"], "LT1", *row) for page, row in zip(pages, expected)]
    )


def test_missing_documents_excludes_unbilled_shipments_and_those_with_a_readable_file(
    run,
):
    billed_shipments = [
        ("lt1", "2/3/2026"),
        ("LT1 ", "1/3/2026"),
        *((reference, "9/3/2026") for reference in "LT2 LT3 MNS4 MNS5".split()),
    ]
    pages = [("LT2.pdf", ""), ("LT3.pdf", ""), ("LT3_b.pdf", "PEDIMENTO: 1")]
    result = run(
        "missing_documents",
        operations=rows(
            "reference invoice_date", *billed_shipments, ("LT6", "PENDIENTE")
        ),
        declaration_pages=rows("file_name text", *pages, page_no=1),
        portal_invoices=[{"reference": "mns4\t", "amount": "junk"}],
    )
    assert_same_rows(
        result,
        [
            ("LT1", "no_document", date(2026, 3, 1), 2),
            ("LT2", "unreadable_document", date(2026, 3, 9), 1),
            ("MNS5", "no_portal_row", date(2026, 3, 9), 1),
        ],
    )


def test_reconciliation_deduplicates_invoices_and_detects_one_cent_differences(run):
    issued_invoices = rows(
        "invoice_no third_party",
        ("C1", 99),
        (" c1", 10),
        ("C2", 4.99),
        ("C3", 0.01),
        status="FACTURADA",
    )
    result = run(
        "invoice_expense_reconciliation",
        payments=rows(
            "invoice_key total", ("c1", 4), ("C1", 6), ("C2", 5), ("C4", None), (" ", 1)
        ),
        receivables=[*issued_invoices, {"invoice_no": "C4", "status": "PROFORMA"}],
    )
    assert_same_rows(
        result,
        [
            ("C1", 2, 10, 2, 10, 0, "balanced"),
            ("C2", 1, 5, 1, Decimal("4.99"), Decimal("-0.01"), "underbilled"),
            ("C3", 0, 0, 1, Decimal("0.01"), Decimal("0.01"), "overbilled"),
            ("C4", 1, 0, 0, 0, 0, "not_billed"),
        ],
    )


def test_null_totals_compare_equal_but_blank_invoice_keys_do_not(run):
    expenses = [
        ("u", "C1", 5),
        (" U", "c1 ", 6),
        ("U", "C2", 5),
        ("v", "", None),
        ("V", "", None),
    ]
    expenses += [("S/D", "C1", 5)] * 2
    assert_same_rows(
        run("duplicate_expenses", payments=rows("uuid invoice_key total", *expenses)),
        [
            (2, "U", 1, 3, 6, True, False),
            (3, "U", 1, 3, 5, False, True),
            (5, "V", 4, 2, None, False, True),
        ],
    )


def test_outliers_require_twenty_rows_per_group_and_must_exceed_the_threshold(run):
    # For 1 to 18, 45 and 45.01, Q1 (5th value) is 5 and Q3 (15th) is 15, so the threshold is 15 + 3 * 10.
    eligible_group = [("flete", amount) for amount in (*range(1, 19), 45, 45.01, 0)]
    undersized_group = [("otro", amount) for amount in (*range(1, 19), 9999)]
    assert_same_rows(
        run(
            "expense_outliers",
            payments=rows(
                "concept subtotal", *eligible_group, *undersized_group, vendor=" v"
            ),
        ),
        [(20, "FLETE", " v", Decimal("45.01"), 20, 5, 15, 45)],
    )


def test_shared_invoice_allocation_rounds_half_to_even(run):
    declarations = [
        ("a", "1", 100, 7, 0.03),
        ("A", "1 ", 500, 7, 9),
        ("A", None, 1, None, 9),
        ("B", "1", None, 2, 9),
    ]
    result = run(
        "shipment_landed_cost",
        operations=rows(
            "reference declaration_no customs_value duty fee_subtotal",
            *declarations,
            invoice_folio="1",
        ),
        payments=rows(
            "concept subtotal",
            (None, 0.05),
            ("Impuestos al comercio exterior", 80),
            invoice_key="1",
        ),
    )
    shares = [Decimal("0.02")] * 2
    assert_same_rows(
        result,
        [
            ("A", 2, 101, 7, *shares, Decimal("108.04")),
            ("B", 1, 0, 2, *shares, Decimal("2.04")),
        ],
    )


def test_vendor_ranking_breaks_ties_by_name_and_excludes_the_treasury(run):
    bills = [
        *((name, 5) for name in "edcba"),
        ("z", 9),
        ("Z ", -2),
        ("Tesoreria de la Federacion", 99),
        ("S/D", 99),
    ]
    result = run(
        "top_vendors_by_client",
        operations=rows("client", ("acme",), ("OTRO",), invoice_folio="1"),
        payments=rows(
            "vendor total", *bills, invoice_key="1", expense_date="31/12/2025"
        ),
    )
    expected = [
        (1, "Z", 2, 7),
        (2, "A", 1, 5),
        (3, "B", 1, 5),
        (4, "C", 1, 5),
        (5, "D", 1, 5),
    ]
    assert_same_rows(result, [("ACME", 2025, *row) for row in expected])


def test_vendor_spellings_are_grouped_transitively_by_edit_distance(run):
    names = ["Peña", "P.E.N.A.", "péna", "PENAS", "penas", "SOLO", "--", "S/D"]
    assert_same_rows(
        run("vendor_spelling_groups", payments=[{"vendor": name} for name in names]),
        [
            ("PEÑA", 1, "PENA", 3),
            ("PENA", 2, "PENA", 3),
            ("PENAS", 2, "PENA", 3),
            ("SOLO", 1, "SOLO", 1),
        ],
    )


def test_scorecard_includes_clients_with_only_a_cancelled_invoice(run):
    crossings = [
        ("r1", "2026-03-09", "A1"),
        ("R2", "2026-03-09", "r1"),
        ("R2", "2026-03-10", "A1"),
    ]
    shared = {
        "client": "a",
        "branch": "VERACRUZ",
        "entry_date": "2/3/2026",
        "invoice_folio": "1",
    }
    invoices = [
        ("A", "FACTURADA", 30, 5),
        ("A", "FACTURADA", 31, 2),
        ("B", "CANCELADA", 0, 9),
    ]
    result = run(
        "client_scorecard",
        operations=rows(
            "reference crossing_date declaration_code", *crossings, **shared
        ),
        payments=[{"invoice_key": "1", "total": 3}],
        receivables=rows(
            "client status credit_days balance", *invoices, invoice_date="1/8/2026"
        ),
    )
    assert_same_rows(
        result, [("A", 2, 1, 1, 0.5, 3, 7, 5), ("B", 0, 0, 0, None, 0, 0, 0)]
    )


def test_taxes_between_tiers_are_unassigned_and_running_total_resets_yearly(run):
    duty_payments = [
        ("2025-12-31", "0", 1),
        ("2026-01-02", " ", 24999),
        ("2026-01-02", " ", 24999.5),
    ]
    duty_payments += [("2026-03-02", "x1", 25000), ("2026-02-02", "X1", 77)]
    assert_same_rows(
        run(
            "duty_funding_summary",
            operations=rows("pay_date declaration_no duty", *duty_payments, client="A"),
        ),
        [
            ("A", "2025-12", 1, 0, 1, 1, 0, 1),
            ("A", "2026-01", 2, 0, Decimal("49998.50"), 24999, 0, Decimal("49998.50")),
            ("A", "2026-03", 1, 0, 25000, 0, 25000, Decimal("74998.50")),
        ],
    )


def test_backlog_counts_early_entries_but_not_same_day_or_reversed_crossings(run):
    shipments = [
        ("1/6/2020", "2024-01-03", 5),
        ("2/1/2024", "2024-01-02", 9),
        ("2/1/2024", None, None),
    ]
    shipments += [("3/1/2024", "2024-01-01", 9)]
    result = run(
        "open_shipments_daily",
        operations=rows(
            "entry_date crossing_date customs_value", *shipments, branch="x"
        ),
    )
    expected = [(0, 0, 1, 5), (2, 1, 2, 5), (0, 1, 1, 0)]
    assert result.count() == 366 + 365 + 243
    assert_same_rows(
        result.filter("day < '2024-01-04'"),
        [("X", date(2024, 1, day), *row) for day, row in enumerate(expected, 1)],
    )


def test_duty_rates_come_only_from_declarations_with_a_single_code(run):
    declarations = [
        ("01, 01,", "a", "usa", 5),
        ("01,02", "A ", "DEU", 50),
        (None, "B", "USA", 1),
    ]
    operations = rows(
        "tariff_codes client origin_country duty_rate",
        *declarations,
        pay_date="2026-01-01",
    )
    assert_same_rows(
        run("tariff_code_usage", operations=operations),
        [(2026, "01", 2, 1, "DEU", 5, 5), (2026, "02", 1, 1, "DEU", None, None)],
    )


def test_any_delayed_operation_marks_shipment_delayed_and_only_delayed_goods_are_listed(
    run,
):
    shared = {"branch": "VERACRUZ", "pay_date": "2026-04-01"}
    operations = rows(
        "reference goods",
        ("A", "x"),
        ("B", "x"),
        ("C", "punctual"),
        **shared,
        **COMPLETION_DATES,
    )
    delayed_operations = [
        ("C", "gasa"),
        ("C", "gasa"),
        ("C", "Gasa"),
        ("C", None),
        (None, "y"),
    ]
    operations += rows("reference goods", *delayed_operations, **shared)
    rates_df = (
        run("on_time_rate", operations=operations)
        .filter("branch_type = 'ALL'")
        .drop("branch_type")
    )
    assert_same_rows(
        rates_df,
        [("completeness", "2026-04", 3, 2, 66), ("target", "2026-04", 3, 0, 0)],
    )
    assert_same_rows(
        run("delayed_by_product", operations=operations),
        [
            ("2026-03", "VERACRUZ", "SIN FAMILIA", goods, 1)
            for goods in ("gasa", "Gasa")
        ],
    )
    assert_same_rows(
        run("delayed_references", operations=operations),
        [("2026-03", "VERACRUZ", "C", ["Gasa", "gasa"])],
    )


def test_delivery_invoiced_after_cutoff_is_reported_as_unbilled(run):
    shipments = [
        ("a", "28/8/2026", "1/9/2026"),
        ("A", "1/9/2026", None),
        ("B", "31/8/2026", "soon"),
    ]
    shipments += [("C", "1/8/2026", "31/8/2026"), ("D", "1/8/2026", None)]
    result = run(
        "unbilled_deliveries",
        operations=rows(
            "reference delivery_date invoice_date", *shipments, client=" x"
        ),
        receivables=rows(
            "reference status",
            ("d", "FACTURADA"),
            ("B", "PROFORMA"),
            invoice_date="2/8/2026",
        ),
    )
    assert_same_rows(
        result,
        [
            ("A", "X", date(2026, 8, 28), 1, False),
            ("B", "X", date(2026, 8, 31), 0, False),
        ],
    )


def test_aging_bucket_bounds_are_inclusive_and_max_days_overdue_excludes_credits(run):
    # The cutoff date is 91 days after 1 June.
    invoices = [
        (92, 1),
        (91, 2),
        (61, 4),
        (60, 8),
        (31, 16),
        (30, 32),
        (1, 64),
        (None, -128),
        (0, 0),
    ]
    receivables = rows(
        "credit_days balance",
        *invoices,
        client="A",
        status="FACTURADA",
        invoice_date="1/6/2026",
    )
    result = run(
        "receivables_aging_buckets",
        receivables=[*receivables, receivables[0] | {"invoice_date": "?"}],
    )
    assert_same_rows(result, [("A", 9, 0, 1, 6, 24, 96, -128, 1, 90)])


def test_reverted_status_creates_a_new_version_and_slippage_uses_the_first_eta(run):
    states = [
        ("open", "5/3/2026"),
        (" OPEN", "5/3/2026"),
        ("held", "7/3/2026"),
        ("open", "5/3/2026"),
    ]
    header = ["CONCAT", "REFERENCE / TRAFICO", "ESTATUS", "ETA"]
    tracking_rows = []
    for month, state in enumerate(states, start=1):
        tracking_rows += make_sheet_rows(
            f"{month}.xlsx", f"2026-0{month}-01", header, ["k", "r/1", *state]
        )
    assert_same_rows(
        run("tracking_change_history", tracking_rows=tracking_rows),
        [
            (
                SHEET_NAME,
                "K",
                1,
                "OPEN",
                "5/3/2026",
                "1.xlsx",
                datetime(2026, 1, 1),
                datetime(2026, 3, 1),
            ),
            (
                SHEET_NAME,
                "K",
                2,
                "HELD",
                "7/3/2026",
                "3.xlsx",
                datetime(2026, 3, 1),
                datetime(2026, 4, 1),
            ),
            (
                SHEET_NAME,
                "K",
                3,
                "OPEN",
                "5/3/2026",
                "4.xlsx",
                datetime(2026, 4, 1),
                None,
            ),
        ],
    )
    operations = rows(
        "reference entry_date",
        ("R/1", "9/3/2026"),
        ("r/1", "3/3/2026"),
        ("R1", "1/1/2026"),
    )
    assert_same_rows(
        run(
            "tracking_eta_accuracy", tracking_rows=tracking_rows, operations=operations
        ),
        [("R/1", date(2026, 3, 5), date(2026, 3, 5), 2, date(2026, 3, 3), -2)],
    )


def test_shadowed_rule_counts_as_overridden_only_when_labels_differ(run):
    rules = [
        (1, "g%", "A"),
        (2, "gasa", "A"),
        (3, "%a", "B"),
        (4, "gas_", "B"),
        (5, "gas", "B"),
    ]
    result = run(
        "rule_hit_audit",
        label_rules=rows(
            "priority pattern label", *rules, rule_set="family", field="goods"
        ),
        operations=rows("goods", ("Gasa",), ("GASA",), ("venda",), (None,)),
    )
    counts = [
        (2, 2, 0, "active"),
        (2, 0, 0, "hidden"),
        (3, 1, 2, "active"),
        (2, 0, 2, "hidden"),
        (0, 0, 0, "unused"),
    ]
    assert_same_rows(
        result, [("family", *rule, *count) for rule, count in zip(rules, counts)]
    )


def test_entity_mean_of_two_and_a_half_crossing_days_rounds_to_two(run):
    crossings = [
        ("BRUNDEX SA", None, "2026-03-04"),
        ("brundex sa", None, "2026-03-05"),
        ("Quelvar", "OTRA", None),
    ]
    shared = {"reference": "R", "pay_date": "2026-03-02", "entry_date": "2/3/2026"}
    result = run(
        "entity_month_pivot",
        operations=rows("client business_unit crossing_date", *crossings, **shared),
    )
    columns = (
        "period",
        "brundex_count",
        "brundex_crossing_days",
        "quelvar_count",
        "quelvar_crossing_days",
    )
    assert_same_rows(result.select(*columns), [("2026-03", 1, 2, 0, None)])


def test_row_recorded_on_publish_date_restates_its_month_and_duplicates_overstate_taxes(
    run,
):
    declarations = [
        ("2026-03-31", "x1", "2026-03-31 23:59:59", 5),
        ("2026-03-31", " X1", "2026-04-01", 7),
    ]
    declarations += [("2026-04-01", "S/D", "2026-04-01", 1)] * 2
    operations = rows(
        "pay_date declaration_no recorded_at duty", *declarations, client="a"
    )
    restatements_df = run("layout_restatements", operations=operations)
    assert_same_rows(
        restatements_df, [("A", "2026-03", 1, 1, 5, 7, datetime(2026, 4, 1))]
    )
    assert_same_rows(
        run("repeated_declarations", operations=operations), [("X1", 1, 2, False, 7)]
    )


def test_reversed_payment_does_not_settle_invoice_and_inactive_months_carry_balance_forward(
    run,
):
    terms = [("1/1/2026", 58), ("1/1/2026", None), ("?", 0)]
    invoices = rows("invoice_date credit_days", *terms, client="a", status="FACTURADA")
    first_invoice_changes = [
        (1, "2026-01-01", 10),
        (1, "2026-01-05", 0),
        (1, "2026-01-05", 10),
    ]
    first_invoice_changes += [(1, "2026-03-01", None), (1, "2026-03-02", 0)]
    other_changes = [
        (2, "2026-01-01", 4),
        (2, "2026-01-02", -1),
        (3, "2026-01-09", 2),
        (99, "2026-04-30", 1),
    ]
    tables = {
        "receivables": invoices,
        "balance_changes": rows(
            "receivable_id changed_at balance", *first_invoice_changes, *other_changes
        ),
    }
    assert_same_rows(
        run("receivables_month_end_history", **tables),
        [
            ("A", "2026-01", 0, 26, 15, 11, -1, 3),
            ("A", "2026-02", 11, 0, 0, 11, 9, 3),
            ("A", "2026-03", 11, 0, 10, 1, -1, 2),
            ("A", "2026-04", 1, 0, 0, 1, -1, 2),
        ],
    )
    assert_same_rows(
        run("client_payment_behaviour", **tables), [("A", 2026, 2, 2, 2, 30.5, 30.5)]
    )
