"""Column expressions, on the edge cases of the broker's rules. All texts are made up for the tests."""

from __future__ import annotations

import sys
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.functions import aging, customs, dates, extraction, keys, money, text
from tests.builders import evaluate


def march_date(day: int) -> date:
    """Return the given day of March 2026. March 2 is a Monday."""
    return date(2026, 3, day)


def as_struct(columns: dict):
    return F.struct(*columns.values())


@pytest.fixture
def check(spark):
    def check_cases(expression, schema: str, cases: dict) -> None:
        assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases

    return check_cases


def test_stripping_removes_exactly_unicode_whitespace(check):
    separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
    check(
        text.stripped("t"), "t string", {"\xa0\t a b\r\n": "a b", " ": "", None: None}
    )
    check(text.collapse_whitespace("t"), "t string", {" A\n\xa0/  B ": "A / B"})


def test_blank_and_missing_text(check):
    flags = F.struct(text.is_blank("t"), text.is_missing("t"))
    check(
        flags,
        "t string",
        {
            None: (True, True),
            "  ": (True, True),
            " s/d": (False, True),
            "\t": (False, False),
        },
    )
    check(text.sentinel_to_null("t"), "t string", {" None ": None, " x ": " x "})
    check(
        text.first_non_blank("a", "b"),
        "a string, b string",
        {(" x", "y"): " x", (" ", " "): " ", ("", None): None},
    )


def test_comma_separated_lists(check):
    check(text.count_items("t"), "t string", {None: 0, " ": 0, "a": 1, "a,b,": 3})
    check(
        text.distinct_items("t"),
        "t string",
        {" 01 , 02,,01": ["01", "02"], " , ": [], None: None},
    )


def test_keys_are_null_rather_than_empty(check):
    invoice = F.struct(keys.invoice_number("s", "f"), keys.invoice_key("s", "f"))
    cases = {
        (" ab", " 12"): ("A12", "A12"),
        (None, "12"): ("12", "12"),
        ("C", " "): ("C", None),
    }
    check(invoice, "s string, f string", cases)
    check(keys.reference_key("t"), "t string", {" ac25/01": "AC2501", "/": None})
    check(
        keys.declaration_key("t"),
        "t string",
        {"25 240 5001094 ": "5001094", "x12": "X12", "": None},
    )
    check(
        keys.composite_key("a", "b"),
        "a string, b string",
        {(None, "\tk "): "||K", (" ", None): None},
    )


def test_date_parsing(check):
    valid_dates = [
        "05/03/2026",
        "5/3/2026",
        " 2026-03-05 10:00:00",
        "5/03/2026 whenever",
    ]
    invalid_dates = [
        None,
        "",
        "31/02/2026",
        "2026-3-5",
        "5/3/26",
        "2026-03-05T10:00",
        "0000-01-01",
        "\t5/3/2026",
        "٥/٣/٢٠٢٦",
    ]
    check(
        dates.parse_date("t"),
        "t string",
        dict.fromkeys(valid_dates, march_date(5)) | dict.fromkeys(invalid_dates),
    )


def test_business_days_match_naive_count(check):
    def count_weekdays(start: date, end: date) -> int:
        if end < start:
            return (
                -count_weekdays(end + timedelta(1), start - timedelta(1))
                if (start - end).days > 1
                else 0
            )
        return sum(
            (start + timedelta(offset)).weekday() < 5
            for offset in range((end - start).days + 1)
        )

    days = [march_date(day) for day in range(1, 17)] + [
        date(1969, 12, 28),
        date(2024, 2, 29),
    ]
    cases = {pair: count_weekdays(*pair) for pair in product(days, days)} | {
        (None, march_date(2)): None,
        (march_date(2), None): None,
    }
    check(dates.business_days("a", "b"), "a date, b date", cases)


def test_elapsed_business_days(check):
    cases = {
        (march_date(start), march_date(end)): days
        for start, end, days in [(2, 2, 0), (6, 9, 1), (7, 7, -1), (9, 2, 0)]
    }
    check(dates.elapsed_business_days("a", "b"), "a date, b date", cases)


def test_period_labels(check):
    labels = F.struct(
        dates.period_of("d"),
        dates.bimonthly_period_of("d"),
        dates.period_label("d"),
        dates.format_date("d"),
    )
    check(
        labels,
        "d date",
        {date(2025, 12, 31): ("2025-12", "2025-11", "DICIEMBRE 2025", "31/12/2025")},
    )
    check(
        dates.week_start("d"),
        "d date",
        {march_date(2): march_date(2), march_date(8): march_date(2)},
    )
    relative_cases = {
        march_date(1): "Es anterior",
        march_date(2): "Es hoy",
        march_date(3): "Es posterior",
        None: None,
    }
    check(dates.relative_day("d", march_date(2)), "d date", relative_cases)


def test_money_parsing(check, spark):
    amounts = {
        "$\xa01,234.50 ": "1234.50",
        None: "0",
        "nan": "0",
        "0.125": "0.12",
        "0.135": "0.14",
        "-.5": "-0.50",
    }
    amounts["0.125" + "0" * 40 + "1"] = "0.13"
    invalid_amounts = [
        "S/D",
        "NaN",
        "1.2.3",
        "1e3",
        ".",
        "9999999999999999.995",
        "9" * 50,
    ]
    check(
        money.parse_money("t"),
        "t string",
        {key: Decimal(value) for key, value in amounts.items()}
        | dict.fromkeys(invalid_amounts),
    )
    with pytest.raises(SparkRuntimeException, match="not an amount: S/D"):
        evaluate(spark, money.parse_money("t", strict=True), "t string", ["1", "S/D"])


def test_division_rounds_half_even_only_on_exact_ties(check):
    pairs = [
        *product(range(-9, 10), [-4, -2, 1, 2, 3, 4]),
        (10**17 + 1, 2 * 10**17),
        (3 * 10**17 - 1, 2 * 10**17),
    ]
    cases = {pair: round(Fraction(*pair)) for pair in pairs} | {(1, 0): None}
    check(money.divide_half_even("a", "b"), "a bigint, b bigint", cases)
    check(
        money.whole_percent("a", "b"),
        "a int, b int",
        {(1, 8): 12, (3, 8): 38, (5, 0): 0},
    )
    check(
        money.equal_share("a", "b"),
        "a decimal(18,2), b int",
        {(Decimal("-0.05"), 2): Decimal("-0.02")},
    )


def test_effective_pay_date_is_selected_by_branch_without_fallback(check):
    own_date = march_date(2)
    partner_date = march_date(3)
    cases = {
        (" corresponsalias", own_date, None): None,
        (None, own_date, partner_date): own_date,
        ("CORRESPONSALIAS NORTE", own_date, partner_date): own_date,
    }
    check(
        customs.effective_pay_date(),
        "branch string, pay_date date, partner_pay_date date",
        cases,
    )


def test_branch_type(check):
    cases = {
        ("Ciudad de México ", "LT1"): "AÉREO AICM",
        ("CIUDAD DE MEXICO", "AC1"): "CORRESPONSALIAS",
        ("MANZANILLO", "mnsalt"): "LAREDO",
        (None, "MNSI1"): "MANZANILLO",
        (None, None): "CORRESPONSALIAS",
    }
    check(customs.branch_type(), "branch string, reference string", cases)


def test_funding_tier_has_gaps(check):
    tiers = {
        "0.99": "SIN CLASIFICAR",
        "1": "FINANCIADO",
        "24999": "FINANCIADO",
        "24999.50": "SIN CLASIFICAR",
        "25000": "PECE",
    }
    check(
        customs.funding_tier(),
        "taxes decimal(28,2)",
        {Decimal(taxes): tier for taxes, tier in tiers.items()},
    )


def test_amendments_and_completeness(check):
    amendment_cases = {
        ("r1", "9"): (None, "9"),
        ("A1", "9"): ("9", None),
        (None, "9"): (None, None),
    }
    check(
        as_struct(customs.split_amendments("c", "n")),
        "c string, n string",
        amendment_cases,
    )
    completeness_cases = {
        (" ", "x"): 0,
        ("junk", "x"): 0,
        ("5/3/2026", ""): 1,
        ("junk", None): 2,
    }
    check(
        customs.completeness_code("d", dates.parse_date("d"), "i"),
        "d string, i string",
        completeness_cases,
    )


def test_duration_buckets(check):
    buckets = {
        None: "?",
        -1: "?",
        0: "1 día o menos",
        2: "2 a 3 días",
        10: "6 a 10 días",
        15: "11 a 15 días",
        16: "+",
    }
    check(customs.duration_bucket("n", over="+", invalid="?"), "n int", buckets)


def test_packaging_parsing(check):
    cases = {
        " 12 bultos\n": (None, "", "", "12 bultos"),
        "2 CONTENEDORES 40HC ( 20 PALLETS )": (2, "40HC", "20 PALLETS", ""),
        "3 contenedores 20 dc": (3, "20 dc", "", ""),
        "1 CONTENEDOR 40HC": (None, "", "", ""),
        None: (None, "", "", ""),
    }
    check(as_struct(customs.parse_packaging()), "packaging string", cases)


def test_aging(check):
    aging_fields = F.struct(
        aging.aging_status("n"), aging.due_alert("n"), aging.display_days_overdue("n")
    )
    cases = {
        3: ("VENCIDO", "overdue", 3),
        0: ("VENCIDO", "overdue", 0),
        -6: ("CORRIENTE", "due_soon", 0),
        -7: ("CORRIENTE", None, 0),
        None: ("SIN FECHA", None, None),
    }
    check(aging_fields, "n int", cases)


def test_declaration_field_extraction(check):
    page = (
        "pedimento:\xa026 0000018 ADUANA: 110 PATENTE: 1234\nENTRADA: 02/03/2026 PREPAGO: 01/01/2020 PAGO: 04/03/2026\n"
        "IMPORTE PAGADO: $ 12,345.60\n1 12345678 00 0 10.000\nRed widget (boxed)\n2 87654321 00 0 5.000\nÑandú de hule "
    )
    fields = ("26 0000018", "110", "1234", "02/03/2026", "04/03/2026", "12,345.60")
    check(
        as_struct(extraction.extract_fields("t")),
        "t string",
        {page: fields, "": ("S/D",) * 6},
    )
    check(
        extraction.extract_line_items("t"),
        "t string",
        {page: "Red widget (boxed) / Ñandú de hule", "x": None},
    )
    check(
        extraction.extract_fields("t", {"n": [r"a(\d)", r"b(\d)"]})["n"],
        "t string",
        {"b1 a2": "2", "B1": "1"},
    )
    check(
        extraction.reference_from_filename("t"),
        "t string",
        {"lt25_x.PDF": "LT25", "copia.pdf.PDF": "copia.PDF"},
    )


def test_invoice_field_extraction(check):
    cases = {
        "Proveedor:\n Fletes SA\nPAGO 04/03/2026\n001 12345678 10\nGasa\n002 12345678 1\nEnd": (
            "Fletes SA",
            "04/03/2026",
            "Gasa",
        ),
        "PAGO: 04/03/2026 PROVEEDOR:": ("", None, None),
        None: (None, None, None),
    }
    check(as_struct(extraction.extract_repair_fields("t")), "t string", cases)
