"""Test that pseudonyms preserve formats, checksums and linkability. All PII is synthetic or a published example."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm.pseudonyms import feistel_permute, pseudonymise
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

KEY = "made up for the tests"
PII_KIND_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+1 (102) 555-0143": "phone",
    "+1 1025550143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ipv4",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "Ana.Ruiz+7@mail.example.com": "email",
    "ana.ruiz+7@mail.example.com": "email",
}
NON_PII_VALUES = (
    "4111111111111112",
    "GB83WEST12345698765432",
    "256.1.1.1",
    "1.2.3.4.5",
    "666-05-1120",
    "102-555-0143",
    "2023-02-29",
    "1848-03-18",
    "0.4111111111111111",
    "f4111111111111111",
    "version 4.0, 2025550143, a@b",
)


def pseudonymize_values(spark, values, key: str = KEY) -> dict[str, tuple[str, list]]:
    rows = [
        (doc_id, f"see {value}, or {value}.", value)
        for doc_id, value in enumerate(values)
    ]
    result = {}
    for row in pseudonymise(documents(spark, rows), key).collect():
        result[row.source] = (
            re.fullmatch(r"see (.*), or \1\.", row.text)[1],
            row.pii_kinds,
        )
    return result


@pytest.fixture(scope="module")
def outcomes(spark) -> dict[str, tuple[str, list]]:
    return pseudonymize_values(spark, [*PII_KIND_BY_VALUE, *NON_PII_VALUES])


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def test_replaces_pii_preserving_format_and_leaves_non_pii_unchanged(outcomes):
    for value, kind in PII_KIND_BY_VALUE.items():
        pseudonym, kinds = outcomes[value]
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and kinds == [kind, kind]
        )
    assert [outcomes[value] for value in NON_PII_VALUES] == [
        (value, []) for value in NON_PII_VALUES
    ]


def test_pseudonyms_are_consistent_across_formats(outcomes):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in outcomes.items()}
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert extract_digits(pseudonyms["+1 (102) 555-0143"]) == extract_digits(
        pseudonyms["+1 1025550143"]
    )
    assert (
        pseudonyms["Ana.Ruiz+7@mail.example.com"].lower()
        == pseudonyms["ana.ruiz+7@mail.example.com"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29/02/2024": "%d/%m/%Y",
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_are_valid_distinct_and_depend_on_the_key(spark, outcomes):
    cards = [
        number
        for number in map(str, range(4000000000000000, 4000000000002000))
        if passes_luhn(number)
    ]
    ip_addresses = [
        f"198.51.{third_octet}.{last_octet}"
        for third_octet in (7, 100)
        for last_octet in range(256)
    ]
    dates = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(400)]
    ssns = [f"{area:03}-01-0001" for area in range(500, 900) if area != 666]
    phones = [
        f"(202) {exchange}-01{line:02}"
        for exchange in (155, 555)
        for line in range(100)
    ]
    invalid_area_phones = [f"({area:03}) 555-0100" for area in range(200)]
    values = [*cards, *ip_addresses, *dates, *ssns, *phones, *invalid_area_phones]
    pseudonyms = {
        value: pseudonym
        for value, (pseudonym, _) in pseudonymize_values(
            spark, [*values, *PII_KIND_BY_VALUE], "another key"
        ).items()
    }

    assert len({pseudonyms[value] for value in values}) == len(values)
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in [*cards, "3782-822463-10005"]
    )
    assert all(ipaddress.ip_address(pseudonyms[address]) for address in ip_addresses)
    assert all(
        1900 <= date.fromisoformat(pseudonyms[day]).year <= 2099 for day in dates
    )
    assert not any(re.match("000|666|9|.*-00-|.*0000", pseudonyms[ssn]) for ssn in ssns)
    assert all(
        re.match(
            r"\([2-9]..\) " + ("[01]" if " 155" in phone else "[2-9]"),
            pseudonyms[phone],
        )
        for phone in phones
    )
    assert all(
        re.match(r"\([01]..\) [2-9]", pseudonyms[phone])
        for phone in invalid_area_phones
    )
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(pseudonyms[value] != outcomes[value][0] for value in PII_KIND_BY_VALUE)


def test_feistel_network_is_bijective(spark):
    digits = F.array(F.col("id") % 7, F.col("id") / 7 % 10, F.col("id") / 70).cast(
        "array<int>"
    )
    rows = (
        spark.range(7 * 10 * 26)
        .select(digits, feistel_permute(digits, F.lit([7, 10, 26]), F.lit(KEY)))
        .collect()
    )
    assert sorted(row[1] for row in rows) == sorted(row[0] for row in rows)
    assert sum(before == after for before, after in rows) < 10


def test_non_pii_and_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows), "found", "pii_kinds")
    result_df = pseudonymise(docs_df, KEY)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.drop("scratch", "odd.name"), [(*row, "extra", []) for row in rows]
    )
    plan = (
        pseudonymise(spark.range(1).selectExpr("string(id) AS text"), KEY)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Exchange", plan.toString())
    assert result_df.limit(0).collect() == []


def test_handles_long_text_with_adjacent_pii_values(spark):
    text = (
        "+1 (202) 555-0143 4111111111111111 192.0.2.44 a@example.com 2024-02-29T10:00\n"
        * 500
    )
    row = pseudonymise(documents(spark, [(1, text, None)]), KEY).first()
    assert shape(row.text) == shape(text) and len(set(row.text.splitlines())) == 1
    assert row.pii_kinds == ["phone", "card", "ipv4", "email", "date"] * 500


def reference_feistel(kind: str, digits: list[int], radices: list[int]) -> list[int]:
    tweak = [hashlib.sha256(KEY.encode()).hexdigest(), kind, *radices]
    state = list(digits)
    for round_num in range(1, 11):
        seed = hashlib.sha256(
            ",".join(
                map(str, [*tweak, round_num, *state[1 - round_num % 2 :: 2]])
            ).encode()
        ).hexdigest()
        for i in range(round_num % 2, len(state), 2):
            digest = xxhash.xxh64(
                i.to_bytes(4, "little"), xxhash.xxh64_intdigest(seed.encode(), 42)
            ).digest()
            state[i] = (state[i] + int.from_bytes(digest, signed=True)) % radices[i]
    return state


def reference_pseudonym(kind: str, value: str) -> str:
    if kind == "date":
        candidate = original = date.fromisoformat(value)
        while candidate is original or (candidate.day <= 12) != (original.day <= 12):
            high, low = reference_feistel(
                kind, divmod((candidate - date(1900, 1, 1)).days, 4297), [17, 4297]
            )
            candidate = date(1900, 1, 1) + timedelta(high * 4297 + low)
        return str(candidate)
    digits = extract_digits(value)
    prefix_length = {"card": 1, "iban": 2, "phone": 3}[kind]
    payload = list(map(int, digits[prefix_length : -1 if kind == "card" else None]))
    new_digits = digits[:prefix_length] + "".join(
        map(str, reference_feistel(kind, payload, [10] * len(payload)))
    )
    digit_iter = iter(append_luhn_digit(new_digits) if kind == "card" else new_digits)
    formatted = re.sub("[0-9]", lambda _: next(digit_iter), value)
    return with_iban_check(formatted) if kind == "iban" else formatted


def append_luhn_digit(payload: str) -> str:
    return next(
        payload + check_digit
        for check_digit in "0123456789"
        if passes_luhn(payload + check_digit)
    )


def with_iban_check(value: str) -> str:
    number = int(
        "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
        )
    )
    return f"{value[:2]}{98 - number % 97:02}{value[4:]}"


def test_pseudonyms_in_random_text_match_reference_implementation(spark):
    def fill_template(template: str) -> str:
        return re.sub("#", lambda _: rng.choice("0123456789"), template)

    rng, rows = random.Random(0), []
    iban_templates = (
        "BE00 #### #### ####",
        "ES00 0### 0### 0### 0### ####",
        "FR00 0### 0### 0### 0### #M## #A#",
    )
    generators = {
        "card": lambda: " ".join(
            re.findall("....", append_luhn_digit(fill_template("4" + "#" * 14)))
        ),
        "iban": lambda: with_iban_check(fill_template(rng.choice(iban_templates))),
        "phone": lambda: fill_template(
            rng.choice(["+44 20 #### ####", "+47 ## ## ## ##", "+49 30 #### ####"])
        ),
        "date": lambda: str(date(1950, 1, 1) + timedelta(rng.randrange(30_000))),
    }
    for doc_id in range(300):
        parts = []
        for kind in rng.choices(list(generators), k=3):
            filler = rng.choice(
                [
                    "in",
                    "BBVA",
                    "100 EUR",
                    "24 hours",
                    "7",
                    fill_template("19##"),
                    fill_template("20##"),
                ]
            )
            parts += [
                (filler, filler),
                (value := generators[kind](), reference_pseudonym(kind, value)),
            ]
        rows.append((doc_id, *map(" ".join, zip(*parts[rng.randint(0, 1) :]))))
    result_df = pseudonymise(documents(spark, rows), KEY).select("doc_id", "text")
    assert_same_rows(result_df, [(doc_id, expected) for doc_id, _, expected in rows])


def test_unicode_emails_are_pseudonymized_and_month_first_dates_do_not_collide(spark):
    emails = [
        "иван.петров@example.com",
        "Иван.Петров@example.com",
        "ana@münchen.de",
        "张伟@example.cn",
        "a@почта.рф",
    ]
    dates = [date(1995, 1, 1) + timedelta(offset) for offset in range(3650)]
    month_first_dates = [f"{day:%m/%d/%Y}" for day in dates]
    pseudonyms = {
        value: pseudonym
        for value, (pseudonym, _) in pseudonymize_values(
            spark, [*emails, *month_first_dates]
        ).items()
    }
    for email in emails:
        original_parts, pseudonym_parts = (
            re.split("[.@]", text)[:-1] for text in (email, pseudonyms[email])
        )
        assert len(pseudonyms[email]) == len(email) and not {
            part for part in original_parts if len(part) > 1
        } & set(pseudonym_parts)
    assert re.fullmatch("[а-я]{4}[.][а-я]{6}@[a-z]{7}.com", pseudonyms[emails[0]])
    assert pseudonyms[emails[1]].lower() == pseudonyms[emails[0]]
    assert len(
        {
            datetime.strptime(pseudonyms[value], "%m/%d/%Y")
            for value in month_first_dates
        }
    ) == len(dates)
