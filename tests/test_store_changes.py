"""Tests for deleting withdrawn rows, restating only changed months and compacting into a self-contained revision."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from shutil import copytree
from unittest.mock import patch

import pytest

from quayside.errors import MissingInputError, QuaysideError
from quayside.plans import store_changes
from quayside.plans.monthly_reports import load_report_store
from quayside.plans.store import PAID_CALENDAR, Store, build_month_filter
from quayside.plans.store_refresh import (
    SOURCE_KEYS,
    WITHDRAWALS,
    apply_extract,
    compact_store,
)
from quayside.session import changed_settings
from quayside.sources.tables import literal_table
from quayside.sources.warehouse import read_table_layout
from tests.builders import make_df, write_tables
from tests.comparison import assert_same_rows
from tests.test_store import make_billed_operation, paid
from tests.test_store_refresh import SKEW_SPLIT_SETTINGS, amended, assert_loaded_from

# C2 spans February and April. Every other invoice is the only one in the month matching its number.
TABLES = {
    "operations": [
        make_billed_operation("1", 1),
        make_billed_operation("2", 2),
        make_billed_operation("2", 4),
        make_billed_operation("5", 5),
        make_billed_operation("6", 6),
    ],
    "payments": [paid("C1", 10), paid("C2", 20), paid("C5", 50), paid("C2", 21)],
    "invoices": [{"prefix": "C", "folio": folio} for folio in (1, 2, 6)],
    "invoice_stamps": [
        {"invoice_id": invoice_id, "uuid": f"u{invoice_id}"}
        for invoice_id in (1, 2, 3, 3)
    ],
}
# Withdraw May's only operation, a C2 payment, C2's stamp and C6's header. Payment 4 is both withdrawn and resent.
WITHDRAWN_IDS = [
    ("operations", 4),
    ("payments", 2),
    ("payments", 4),
    ("payments", 99),
    ("invoices", 3),
]
WITHDRAWN_IDS += [("invoice_stamps", 2), ("invoice_stamps", 2), ("invoices", None)]
RESENT_PAYMENT = paid("C2", 21) | {"payment_id": 4}
AFFECTED_PERIODS = ["2026-02", "2026-04", "2026-05", "2026-06"]


def make_withdrawals(spark, rows):
    return {WITHDRAWALS: literal_table(spark, "source string, id bigint", rows)}


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> tuple[str, str]:
    """Load and refresh a store, then return its path and the path of the raw tables it should now match."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    with changed_settings(spark, SKEW_SPLIT_SETTINGS):
        load_report_store(
            spark,
            write_tables(tmp_path_factory.mktemp("raw"), **TABLES),
            output=store_dir,
        )
        apply_extract(
            spark,
            make_withdrawals(spark, WITHDRAWN_IDS)
            | {"payments": make_df(spark, "payments", RESENT_PAYMENT)},
            store_dir,
        )
    keyed_tables = amended(TABLES, {})
    remaining = {
        name: [
            row for row in keyed_tables[name] if (name, row[key]) not in WITHDRAWN_IDS
        ]
        for name, key in SOURCE_KEYS.items()
    }
    return store_dir, write_tables(
        tmp_path_factory.mktemp("left"),
        **amended(remaining, {"payments": [RESENT_PAYMENT]}),
    )


def test_withdrawals_delete_rows_and_quarantine_orphans_like_full_load(spark, stores):
    store = Store.open(spark, stores[0])
    assert_loaded_from(store, stores[1])
    assert store.periods(PAID_CALENDAR, build_month_filter()) == [
        "2026-01",
        "2026-02",
        "2026-04",
        "2026-06",
    ]


def test_rejects_unknown_withdrawal_table_and_unknown_revision(spark, stores):
    with pytest.raises(QuaysideError, match="cannot be withdrawn from receivables"):
        apply_extract(
            spark,
            make_withdrawals(spark, [("payments", 1), ("receivables", 1)]),
            stores[0],
        )
    with pytest.raises(MissingInputError, match="revision 3"):
        store_changes.restate_ledger(spark, stores[0], since=3)


def test_restate_ledger_lists_changed_lines_without_reading_unchanged_months(
    spark, stores, tmp_path
):
    store_dir = copytree(stores[0], tmp_path / "store")
    for file in (january_files := list(store_dir.glob("*/*/*=2026-01/*.parquet"))):
        file.write_bytes(b"deliberately corrupted for the test")
    changes_df = store_changes.restate_ledger(spark, str(store_dir), since=1)
    c2_changes = [
        ("withdrawn", 1, 2, None),
        ("withdrawn", 1, None, "u2"),
        ("added", 1, None, None),
    ]
    expected = [
        (period, *change) for period in ("2026-02", "2026-04") for change in c2_changes
    ]
    expected += [
        ("2026-05", "withdrawn", 1, 3, None),
        ("2026-05", "withdrawn", 1, None, None),
    ]
    expected += [
        ("2026-06", "withdrawn", 2, None, "u3"),
        ("2026-06", "added", 1, None, None),
    ]
    assert len(january_files) == 5
    assert_same_rows(
        changes_df.select("period", "change", "line_count", "payment_id", "uuid"),
        expected,
    )


def test_update_republishes_only_stale_months_and_recovers_after_failure(
    spark, stores, tmp_path, output
):
    def run_update(error: Exception | None = None, **options) -> list[str]:
        with patch.object(
            store_changes, "publish_monthly_reports", side_effect=error
        ) as publish_mock:
            months_df = store_changes.update_monthly_reports(
                spark, str(store_dir), output=output, **options
            )
        periods = [row.period for row in months_df.collect() if row.republished]
        assert [call.kwargs["periods"] for call in publish_mock.call_args_list] == [
            periods
        ] * bool(periods)
        return periods

    store_dir = tmp_path / "store"
    copytree(f"{stores[0]}/revision=1", store_dir / "revision=1")
    assert (run_update(), run_update()) == (["2026-01", *AFFECTED_PERIODS], [])
    copytree(f"{stores[0]}/revision=2", store_dir / "revision=2")
    with pytest.raises(OSError):
        run_update(OSError("made-up failure"))
    assert run_update() == AFFECTED_PERIODS
    assert run_update(as_of=date(2026, 1, 2)) == [
        "2026-01",
        "2026-02",
        "2026-04",
        "2026-06",
    ]


def test_compaction_rebuckets_same_rows_into_self_contained_revision(
    spark, settings, stores, tmp_path
):
    store_dir = copytree(stores[0], tmp_path / "store")
    with settings(SKEW_SPLIT_SETTINGS):
        compact_store(spark, str(store_dir), buckets=3)
    standalone_dir: Path = copytree(
        store_dir / "revision=3", tmp_path / "alone" / "revision=3"
    )
    compacted_store = Store.open(spark, str(standalone_dir.parent))
    assert_loaded_from(compacted_store, stores[1])
    assert read_table_layout(spark, f"{standalone_dir}/payments").buckets == 3
    assert_same_rows(
        compacted_store.paid_operations(build_month_filter()).select("operation_id"),
        [(1,), (2,), (3,), (5,)],
    )
