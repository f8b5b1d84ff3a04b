"""Tests that one-to-one assignment matches a brute-force search and preserves ledger totals."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.errors import MissingInputError
from quayside.operators.assignment import choose_days, pair_by_day
from quayside.plans.bill_assignment import portal_bill_assignment
from quayside.plans.documents_sql import PORTAL_INVOICE_LOAD
from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.session import MIN_SPLIT_ROWS_SETTING, changed_settings
from quayside.sources.tables import literal_table
from tests.builders import read_parquet_rows, write_tables
from tests.comparison import assert_same_rows, run_sql


def brute_force_pairs(left: list[tuple], right: list[tuple]) -> list[tuple]:
    """Return matched id pairs for ``(day, id)`` rows by trying every combination of dated rows, earliest first."""
    left, right = (
        sorted(side, key=lambda row: (row[0] or date.max, row[1]))
        for side in (left, right)
    )
    dated_rows = [[row for row in side if row[0]] for side in (left, right)]
    size = min(map(len, dated_rows))
    candidates = (
        (left_rows, right_rows)
        for left_rows in combinations(dated_rows[0], size)
        for right_rows in combinations(dated_rows[1], size)
    )
    best = min(
        candidates,
        key=lambda candidate: sum(
            abs((left_row[0] - right_row[0]).days)
            for left_row, right_row in zip(*candidate)
        ),
    )
    ordered_sides = (
        [*matched, *(row for row in side if row not in matched)]
        for matched, side in zip(best, (left, right))
    )
    return [(left_row[1], right_row[1]) for left_row, right_row in zip(*ordered_sides)]


def brute_force_pairs_by_group(left: list[tuple], right: list[tuple]) -> list[tuple]:
    groups = defaultdict(lambda: ([], []))
    for side_index, side in enumerate((left, right)):
        for key, *row in side:
            groups[key][side_index].append(tuple(row))
    return [
        pair
        for key, sides in groups.items()
        if key is not None
        for pair in brute_force_pairs(*sides)
    ]


@settings(max_examples=400, deadline=None)
@given(
    *[st.lists(st.sampled_from([0, 1, 2, 4, 6, 7, 12, 30]), min_size=1, max_size=9)] * 2
)
def test_choose_days_returns_earliest_minimum_cost_selection(left_days, right_days):
    demand, supply = sorted(map(sorted, (left_days, right_days)), key=len)
    best = min(
        combinations(supply, len(demand)),
        key=lambda days: sum(abs(a - b) for a, b in zip(days, demand)),
    )
    days = sorted({*demand, *supply})
    demand, supply, best = (
        [side.count(day) for day in days] for side in (demand, supply, best)
    )
    assert choose_days(days, demand, supply) == best


def test_small_groups_match_brute_force(spark):
    rng = random.Random(0)
    days = [None, *(date(2026, 1, 1) + timedelta(offset) for offset in range(9))]
    sides = [
        [
            (rng.choice([None, *range(300)]), rng.choice(days), row_id)
            for row_id in range(1000)
        ]
        for _ in "lr"
    ]
    tables = (
        literal_table(spark, "key int, day date, id long", side) for side in sides
    )
    assert_same_rows(pair_by_day(*tables, ["key"]), brute_force_pairs_by_group(*sides))


def test_skewed_group_is_paired_exactly_without_enumerating_candidate_pairs(spark):
    def make_table(count: int, day_step: int):
        day_expr = f"date_from_unix_date(int(id DIV 100 * {day_step})) AS day"
        return spark.range(count).selectExpr("0 AS key", day_expr, "id")

    with changed_settings(
        spark,
        {MIN_SPLIT_ROWS_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        pairs = (
            pair_by_day(make_table(100_000, 1), make_table(50_000, 2), ["key"])
            .toArrow()
            .to_pydict()
        )
    assert dict(zip(pairs["right_id"], pairs["left_id"])) == {
        n: n // 100 * 200 + n % 100 for n in range(50_000)
    }


def test_assigns_each_bill_at_most_once_and_preserves_ledger_totals(
    spark, medium_tables, output
):
    ledger_columns = "operation_id, payment_id, period, reference, total"
    bill_columns = "paid_on, goods, invoice_no, vendor"
    lines = run_sql(
        medium_tables,
        f"SELECT {ledger_columns}, {bill_columns} FROM ({EXPENSE_LEDGER}) WHERE kind = 'expense'",
    )
    accepted_bills_sql = f"SELECT portal_id, reference, amount, {bill_columns} FROM ({PORTAL_INVOICE_LOAD}) WHERE accepted"
    bills = {bill[0]: bill for bill in run_sql(medium_tables, accepted_bills_sql)}
    keyed_lines = [
        (((line[3] or "").strip().upper(), line[4] or 0), line[5], line[:2])
        for line in lines
    ]
    bill_id_by_line = dict(
        brute_force_pairs_by_group(
            keyed_lines, [(bill[1:3], bill[3], bill[0]) for bill in bills.values()]
        )
    )

    def enrich_line(line: tuple) -> tuple:
        bill = bills.get(bill_id_by_line.get(line[:2]), [None] * 7)
        gap_days = abs((line[5] - bill[3]).days) if line[5] and bill[3] else None
        return (
            *line[:5],
            bill[0],
            gap_days,
            *(
                bill_value or line_value
                for line_value, bill_value in zip(line[5:], bill[3:])
            ),
        )

    assigned = portal_bill_assignment(spark, medium_tables, output=output).collect()
    assert_same_rows(assigned, map(enrich_line, lines))
    unused_ids = [
        row["portal_id"] for row in read_parquet_rows(f"{output}/unused_bills")
    ]
    used_ids = [row.portal_id for row in assigned if row.portal_id is not None]
    assert used_ids and sorted(used_ids + unused_ids) == sorted(bills)


def test_missing_portal_invoices_leave_lines_unmatched_and_missing_ledger_raises(
    spark, tmp_path, output
):
    billed_operation = {
        "branch": "CORRESPONSALIAS",
        "invoice_date": "1/3/2026",
        "invoice_folio": "1",
        "reference": "MNS1",
    }
    payment = {"invoice_key": "1", "vendor": "V", "concept": "FLETE"}
    data = write_tables(
        tmp_path, ["portal_invoices"], operations=[billed_operation], payments=[payment]
    )
    assert_same_rows(
        portal_bill_assignment(spark, data).select("payment_id", "portal_id", "vendor"),
        [(1, None, "V")],
    )
    with pytest.raises(MissingInputError):
        portal_bill_assignment(spark, data, ledger_path=output)
