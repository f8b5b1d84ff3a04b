"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

A value that passes its format's validation is encoded as a mixed-radix digit array. A keyed Feistel
network permutes the space of such arrays, and the result is formatted with the original punctuation
and recomputed check digits. Pseudonyms therefore preserve length and validity, equal values map to
the same pseudonym in every document, and distinct values never collide. No mapping table or shuffle
is needed.

Each candidate start position is validated independently, and overlaps are resolved only among valid
matches, so an adjacent number neither hides a value nor changes its pseudonym.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import unique_column_name
from quayside.operators.columns import quoted, with_pushdown_barrier

FEISTEL_ROUNDS = 10
# There are exactly 17 * 4297 days from 1900 to 2099, so two mixed-radix digits cover the range exactly.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# A match cannot start or end inside a word or a dotted number. A time of day may follow a date.
BEFORE = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
AFTER = r"(?:(?![A-Za-z0-9])|(?=T[0-9]))(?!\.[0-9])"
# Captures enough text to validate a candidate. Only email addresses exceed 46 characters.
EXCERPT_PATTERN = r"(?:[^\s@]{1,64}@\S{1,256})?.{0,48}"
# Upper bound on the number of candidate start positions inside a single match.
MAX_INNER_STARTS = 184
# Even for the smaller subset of dates, cycle walking exceeds this limit for only one key in a billion.
MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. Formats of the same kind share their pseudonyms.

    For a value that matches ``pattern`` and passes ``is_valid``, ``digits`` and ``radices`` return two
    integer arrays of equal length, and ``write`` formats the value with replacement digits. If ``side``
    splits the digit arrays into two subsets, a pseudonym stays in the same subset as the original.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    side: Callable[[Column], Column] | None = None
    # Flags a low-confidence match, which is dropped if a later high-confidence match overlaps it.
    is_doubtful: Callable[[Column], Column] = lambda value: F.lit(False)


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    text_col: str = "text",
    kinds_col: str | None = "pii_kinds",
) -> DataFrame:
    """Replace PII in the text with pseudonyms, and list the kind of each replaced value in ``kinds_col``.

    The defaults cover email addresses, IBANs, card numbers, IPv4 addresses, US social security
    numbers, dates and phone numbers; see ``standard_formats``. Values that fail validation and all
    other text are left unchanged. When matches overlap, the first takes precedence.

    Null or empty text is returned unchanged with no kinds. Long text is scanned in full, in linear time.
    All rows, including duplicates, and all columns are preserved, except that an existing ``kinds_col``
    is overwritten. Empty input produces empty output.

    A digest of ``key`` appears in the query plan, so protect plans and event logs like the key itself.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    formats = standard_formats() if formats is None else formats
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    start_pattern = f"{BEFORE}(?=(?:{'|'.join(fmt.pattern for fmt in formats)}){AFTER})"
    text = F.col(quoted(text_col))
    result_col = unique_column_name(docs, "found")
    # Prepend a space so that a match at the start of the text also has a preceding segment.
    padded = F.concat(F.lit(" "), text)
    excerpts = F.regexp_extract_all(
        padded, F.lit(f"{start_pattern}(?=({EXCERPT_PATTERN}))"), 1
    )
    candidates = F.transform(
        excerpts, lambda excerpt: _build_replacement(excerpt, formats, key_digest)
    )

    def rewrite_text(replacements: Column) -> Column:
        segments = F.split(padded, start_pattern)
        return F.when(
            F.exists(replacements, F.isnotnull),
            _let(
                segments, lambda segments: _apply_replacements(segments, replacements)
            ),
        )

    result_df = with_pushdown_barrier(
        docs, result_col, F.when(text.rlike("[0-9@]"), _let(candidates, rewrite_text))
    )
    updates = {
        text_col: F.coalesce(F.substr(F.col(result_col)["text"], F.lit(2)), text)
    }
    if kinds_col:
        updates[kinds_col] = F.coalesce(F.col(result_col)["kinds"], F.array())
    return result_df.withColumns(updates).drop(result_col)


def feistel_permute(digits: Column, radices: Column, tweak: Column) -> Column:
    """Apply a permutation over all digit arrays with these radices, keyed by the secret ``tweak``.

    The two Feistel halves are the even and odd positions. Each round adds a pseudorandom function
    of one half to the other, so it can always be inverted by subtraction.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        other_half = F.filter(state, lambda _, idx: idx % 2 != round_num % 2).cast(
            "array<string>"
        )
        seed = F.sha2(F.concat_ws(",", tweak, round_num, other_half), 256)

        def shift_half(seed: Column) -> Column:
            def shift_digit(digit: Column, idx: Column) -> Column:
                radix = F.get(radices, idx)
                shifted = (digit + F.pmod(F.xxhash64(seed, idx), radix)) % radix
                return F.when(idx % 2 == round_num % 2, shifted.cast("int")).otherwise(
                    digit
                )

            return F.transform(state, shift_digit)

        return _let(seed, shift_half)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        digits.cast("array<int>"),
        apply_round,
    )


def standard_formats(day_first: bool = True) -> list[PiiFormat]:
    """Return the built-in formats. Slash dates fall back to the other day/month order only if parsing fails.

    A date's pseudonym is valid in both orders if and only if the original date is.
    """
    slash_layouts = (
        ["dd/MM/yyyy", "MM/dd/yyyy"] if day_first else ["MM/dd/yyyy", "dd/MM/yyyy"]
    )
    date_formats = map(date_format, ("yyyy-MM-dd", "dd.MM.yyyy", *slash_layouts))
    return [
        EMAIL,
        IBAN,
        UNLISTED_IBAN,
        CARD,
        IPV4,
        SOCIAL_SECURITY,
        *date_formats,
        NORTH_AMERICAN_PHONE,
        INTERNATIONAL_PHONE,
    ]


def date_format(layout: str) -> PiiFormat:
    """Build a date format for 1900 to 2099 from a Spark pattern of ``yyyy``, ``MM``, ``dd`` and punctuation."""
    high_radix, low_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY))

    def digits_to_date(digits: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY), digits[0] * low_radix + digits[1])

    return PiiFormat(
        "date",
        "".join("[0-9]" if char.isalpha() else f"\\{char}" for char in layout),
        digits=lambda value: F.array(
            F.floor(to_day_offset(value) / low_radix), to_day_offset(value) % low_radix
        ),
        radices=lambda value: F.lit(list(DAY_RADICES)),
        write=lambda value, digits: F.date_format(digits_to_date(digits), layout),
        is_valid=lambda value: to_day_offset(value).between(
            0, high_radix * low_radix - 1
        ),
        side=lambda digits: F.dayofmonth(digits_to_date(digits)) <= 12,
    )


def _build_replacement(
    excerpt: Column, formats: Sequence[PiiFormat], key_digest: str
) -> Column:
    """Return ``(kind, text, is_doubtful)`` for the first format with a valid match at the excerpt's start, or null."""

    def try_parse(format_idx: int, fmt: PiiFormat) -> Column:
        def parse_if_valid(value: Column) -> Column:
            fields = {
                "format": F.lit(format_idx),
                "kind": F.lit(fmt.kind),
                "value": value,
                "doubt": fmt.is_doubtful(value),
            }
            fields |= {
                "digits": fmt.digits(value).cast("array<int>"),
                "radices": fmt.radices(value).cast("array<int>"),
            }
            parsed = F.struct(*(field.alias(name) for name, field in fields.items()))
            return F.when(value != "", F.when(fmt.is_valid(value), parsed))

        return _let(
            F.regexp_extract(excerpt, f"^(?:{fmt.pattern}){AFTER}", 0), parse_if_valid
        )

    def build_pseudonym(parsed: Column) -> Column:
        def dispatch_by_format(
            build_expr: Callable[[PiiFormat], Column | None],
        ) -> Column:
            exprs = (
                (format_idx, build_expr(fmt)) for format_idx, fmt in enumerate(formats)
            )
            cases = (
                F.when(parsed["format"] == format_idx, expr)
                for format_idx, expr in exprs
                if expr is not None
            )
            return F.coalesce(*cases, F.lit(None))

        def to_walk_state(digits: Column) -> Column:
            same_side = dispatch_by_format(
                lambda fmt: fmt.side and fmt.side(digits) == fmt.side(parsed["digits"])
            )
            return F.struct(
                digits.alias("digits"), F.coalesce(same_side, F.lit(True)).alias("done")
            )

        def cycle_walk(state: Column, _: Column) -> Column:
            """Run one cycle-walking step. Repeating until the digits return to their subset permutes that subset."""
            next_state = _let(
                feistel_permute(state["digits"], parsed["radices"], tweak),
                to_walk_state,
            )
            return F.when(state["done"], state).otherwise(next_state)

        tweak = F.concat_ws(
            ",",
            F.lit(key_digest),
            parsed["kind"],
            parsed["radices"].cast("array<string>"),
        )
        initial_state = F.struct(
            parsed["digits"].alias("digits"), F.lit(False).alias("done")
        )
        permuted = F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)), initial_state, cycle_walk
        )["digits"]
        text = _let(
            permuted,
            lambda digits: dispatch_by_format(
                lambda fmt: fmt.write(parsed["value"], digits)
            ),
        )
        replacement = F.struct(
            parsed["kind"].alias("kind"),
            text.alias("text"),
            parsed["doubt"].alias("is_doubtful"),
        )
        return F.when(F.isnotnull(parsed), replacement)

    return _let(
        F.coalesce(
            *(try_parse(format_idx, fmt) for format_idx, fmt in enumerate(formats))
        ),
        build_pseudonym,
    )


def _apply_replacements(segments: Column, replacements: Column) -> Column:
    """Return the new ``text`` and ``kinds``. Segment i + 1 runs from the start of ``replacements[i]`` to the next start."""

    def count_inner_starts(value: Column, idx: Column) -> Column:
        def advance(acc: Column, segment: Column) -> Column:
            end = acc[0] + F.length(segment)
            return F.when(
                acc[0] < length, F.array(end, acc[1] + (end < length).cast("int"))
            ).otherwise(acc)

        length = F.length(value["text"])
        initial = F.array(F.lit(0), F.lit(0))
        n_inner_starts = F.aggregate(
            _run(segments, idx + 1, F.lit(MAX_INNER_STARTS)), initial, advance
        )[1]
        return F.when(F.length(segments[idx + 1]) >= length, 0).otherwise(
            n_inner_starts
        )

    def get_skip_count(value: Column, idx: Column) -> Column:
        """Return how many later starts a match covers, or null if it is invalid or superseded."""

        def null_if_superseded(n_inner_starts: Column) -> Column:
            has_confident_match = F.exists(
                _run(replacements, idx, n_inner_starts + 1),
                lambda other: ~other["is_doubtful"],
            )
            return F.when(value["is_doubtful"] & has_confident_match, None).otherwise(
                n_inner_starts
            )

        return F.when(
            F.isnotnull(value), _let(count_inner_starts(value, idx), null_if_superseded)
        )

    def assemble_text(skip_counts: Column) -> Column:
        def build_span(idx: Column) -> Column:
            replacement = replacements[idx]
            span_text = F.array_join(_run(segments, idx + 1, skip_counts[idx] + 1), "")
            replaced = F.struct(
                F.overlay(span_text, replacement["text"], 1).alias("text"),
                replacement["kind"].alias("kind"),
            )
            unchanged = F.struct(
                segments[idx + 1].alias("text"),
                F.lit(None).cast("string").alias("kind"),
            )
            return F.when(F.isnull(skip_counts[idx]), unchanged).otherwise(replaced)

        def concat_spans(spans: Column) -> Column:
            text = F.concat(segments[0], F.array_join(spans["text"], ""))
            return F.struct(
                text.alias("text"), F.array_compact(spans["kind"]).alias("kinds")
            )

        return _let(
            F.transform(_non_overlapping_positions(skip_counts), build_span),
            concat_spans,
        )

    return _let(F.transform(replacements, get_skip_count), assemble_text)


def _non_overlapping_positions(skip_counts: Column) -> Column:
    """Return the indices visited by a left-to-right scan that skips ``skip_counts[i]`` entries after index i.

    Appending to an array in SQL copies it. Encoding the entries as ``index:skip_count;`` and consuming
    them with a regex keeps the scan linear.
    """
    entries = F.transform(
        skip_counts,
        lambda skip_count, idx: F.format_string(
            "%d:%d;", idx, F.zeroifnull(skip_count)
        ),
    )
    skip_pattern = "|".join(
        f"{count};(?:[^;]*+;){{{count}}}" for count in range(MAX_INNER_STARTS + 1)
    )
    return F.regexp_extract_all(
        F.array_join(entries, ""), F.lit(f"([0-9]+):(?:{skip_pattern})"), 1
    ).cast("array<int>")


def _run(values: Column, start: Column, count: Column) -> Column:
    """Return a subarray, padded with nulls past the end. Unlike ``slice``, this does not copy the whole array."""
    return F.transform(
        F.sequence(start, start + count - 1), lambda idx: F.get(values, idx)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _strip_non_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _split_digits(numerals: Column) -> Column:
    return F.regexp_extract_all(numerals, F.lit("[0-9]"), 0).cast("array<int>")


def _join_digits(digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), "")


def _replace_trailing_digits(value: Column, numerals: Column) -> Column:
    """Replace the trailing digits of ``value`` with ``numerals``, preserving all other characters."""
    new_digits = _split_digits(
        F.overlay(
            _strip_non_digits(value),
            numerals,
            F.length(_strip_non_digits(value)) - F.length(numerals) + 1,
        )
    )
    return _join_digits(
        F.zip_with(
            F.split(value, "[0-9]"),
            new_digits,
            lambda sep, digit: F.concat_ws("", sep, digit),
        )
    )


def _decimal_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    kept_first: int,
    check_digit: Callable[[Column], Column] | None = None,
    mend: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format that preserves ``kept_first`` leading digits, with optional ``check_digit`` and ``mend`` post-processing."""

    def extract_payload(value: Column) -> Column:
        return F.regexp_extract(
            _strip_non_digits(value),
            f"^.{{{kept_first}}}(.*){'.' if check_digit else ''}$",
            1,
        )

    def format_value(value: Column, digits: Column) -> Column:
        numerals = F.concat(
            F.left(_strip_non_digits(value), F.lit(kept_first)), _join_digits(digits)
        )
        numerals = (
            F.concat(numerals, check_digit(numerals).cast("string"))
            if check_digit
            else numerals
        )
        return _let(
            _let(numerals, lambda numerals: _replace_trailing_digits(value, numerals)),
            mend,
        )

    return PiiFormat(
        kind,
        pattern,
        digits=lambda value: _split_digits(extract_payload(value)),
        radices=lambda value: F.array_repeat(
            F.lit(10), F.length(extract_payload(value))
        ),
        write=format_value,
        is_valid=is_valid,
    )


def _luhn_check_digit(numerals: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        _split_digits(F.reverse(numerals)),
        lambda digit, idx: F.when(idx % 2 == 0, F.get(doubled, digit)).otherwise(digit),
    )
    return F.pmod(-F.aggregate(terms, F.lit(0), lambda total, term: total + term), 10)


def _iban_remainder(value: Column) -> Column:
    """Compute mod 97 of the account, country code and check digits, in that order, mapping A-Z to 10-35."""
    chars = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _set_iban_check_digits(value: Column) -> Column:
    checksum = 98 - _iban_remainder(F.overlay(value, F.lit("00"), 3))
    return F.overlay(value, F.lpad(checksum.cast("string"), 2, "0"), 3)


def _extract_int_fields(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _choose_by_octet_width(octet: Column, *choices: int) -> Column:
    return F.element_at(F.lit(list(choices)), F.length(octet.cast("string")))


def _format_ipv4(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        _extract_int_fields(value, "[0-9]+"),
        digits,
        lambda octet, digit: _choose_by_octet_width(octet, 0, 10, 100) + digit,
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _ssn_digits(value: Column) -> Column:
    area, group, serial = (
        _extract_int_fields(value, "[0-9]+")[idx] for idx in range(3)
    )
    return F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)


def _format_ssn(value: Column, digits: Column) -> Column:
    area = digits[0] + F.when(digits[0] >= 665, 2).otherwise(1)
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _extract_national_number(value: Column) -> Column:
    return _split_digits(F.right(_strip_non_digits(value), F.lit(10)))


def _choose_by_phone_position(
    value: Column, assigned: int, unassigned: int, default: int
) -> Column:
    """Choose a constant per digit. Area codes and exchanges starting with 2-9 are assigned; pseudonyms preserve this."""

    def choose(digit: Column, idx: Column) -> Column:
        return (
            F.when(~idx.isin(0, 3), default)
            .when(digit >= 2, assigned)
            .otherwise(unassigned)
        )

    return F.transform(_extract_national_number(value), choose)


def _national_phone_digits(value: Column) -> Column:
    return F.zip_with(
        _extract_national_number(value),
        _choose_by_phone_position(value, 2, 0, 0),
        lambda digit, offset: digit - offset,
    )


def _format_national_phone(value: Column, digits: Column) -> Column:
    numerals = _join_digits(
        F.zip_with(
            digits,
            _choose_by_phone_position(value, 2, 0, 0),
            lambda digit, offset: digit + offset,
        )
    )
    return _let(numerals, lambda numerals: _replace_trailing_digits(value, numerals))


def _email_chars(value: Column) -> Column:
    """Return the characters of an email address before its top-level domain."""
    return F.regexp_extract_all(F.regexp_replace(value, r"\.[^.]*$", ""), F.lit("."), 0)


@cache
def _build_alphabets_sql() -> str:
    """Build SQL listing ``[first code point, size]`` for each same-category range of letters, marks or numbers.

    The Unicode version is pinned to keep pseudonyms stable. Uppercase and lowercase ranges have matching
    boundaries, so case variants of an address map to case variants of the same pseudonym.
    """

    def get_range_key(code_point: int) -> tuple[str, int]:
        return (
            unicodedata.ucd_3_2_0.category(chr(code_point)),
            ord(chr(code_point).swapcase()[0]) - code_point,
        )

    alphabets = (
        list(group)
        for (category, _), group in groupby(range(1 << 16), get_range_key)
        if category[0] in "LMN"
    )
    return f"from_json('{[[alphabet[0], len(alphabet)] for alphabet in alphabets if len(alphabet) > 1]}', 'array<array<int>>')"


def _find_alphabet(char: Column) -> Column:
    """Return the code point range containing ``char``. Punctuation gets a range of size one, so it never changes."""

    def find_range(code_point: Column) -> Column:
        matches = F.filter(
            F.expr(_build_alphabets_sql()),
            lambda alphabet: (code_point - alphabet[0]).between(0, alphabet[1] - 1),
        )
        ascii_cases = (
            F.when(code_point.between(*map(ord, bounds)), F.lit([ord(bounds[0]), size]))
            for bounds, size in ASCII_RUNS
        )
        return F.coalesce(
            *ascii_cases,
            F.when(code_point > 127, F.get(matches, 0)),
            F.array(code_point, F.lit(1)),
        )

    return _let(F.ascii(char), find_range)


def _format_email(value: Column, digits: Column) -> Column:
    def decode_char(char: Column, digit: Column) -> Column:
        return F.decode(
            F.unhex(F.lpad(F.hex(_find_alphabet(char)[0] + digit), 8, "0")), "UTF-32"
        )

    chars = F.zip_with(_email_chars(value), digits, decode_char)
    return F.concat(F.array_join(chars, ""), F.regexp_extract(value, r"\.[^.]*$", 0))


def _build_country_pattern(
    countries_by_length: dict[int, str], char_pattern: str
) -> str:
    """Build a regex matching any country code followed by ``char_pattern`` repeated to that country's length."""
    return "|".join(
        f"(?:{'|'.join(codes.split())})(?:{char_pattern}){{{length}}}"
        for length, codes in countries_by_length.items()
    )


def _iban_format(pattern: str) -> PiiFormat:
    """Build an IBAN format that preserves the country code and all other letters."""
    return _decimal_format(
        "iban",
        pattern,
        lambda value: _iban_remainder(value) == 1,
        2,
        mend=_set_iban_check_digits,
    )


ASCII_RUNS = (("az", 26), ("AZ", 26), ("09", 10))
# Thai, Lao, kana and Chinese characters. These are written without spaces, so a change of script ends an address.
UNSPACED_SCRIPT_PATTERN = r"[\u0e00-\u0eff\u3040-\u9fff]"
LETTER = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_PATTERN[1:-1]}]]"
# IBAN registry countries, keyed by the number of characters after the country code.
IBAN_COUNTRIES_BY_LENGTH = {
    13: "NO",
    14: "BE",
    16: "DK FI FK FO GL NL SD",
    17: "MK SI",
    18: "AT BA EE KZ LT LU MN XK",
    19: "CH HR LI LV",
    20: "BG BH CR DE GB GE IE ME RS VA",
    21: "AE GI IL IQ OM SO TL",
    22: "AD CZ ES MD PK RO SA SE SK TN VG",
    23: "LY PT ST",
    24: "IS TR",
    25: "BI DJ FR GR IT MC MR SM",
    26: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    27: "BR EG PS QA UA",
    28: "JO KW MU YE",
    29: "MT SC",
    30: "LC",
    31: "RU",
}
# Calling codes with a single standard number length, keyed by the number of digits after the code.
PHONE_COUNTRIES_BY_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 56 351 380 420 421",
    10: "7 30 44 52 57 90 91",
}
OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# Letters keep their script and case, and digits stay digits. Other characters and the top-level domain are preserved.
EMAIL = PiiFormat(
    "email",
    rf"(?=[^\s@]{{1,64}}+@)(?:(?<!{LETTER})[{LETTER}0-9][{LETTER}0-9._%+-]*+|{UNSPACED_SCRIPT_PATTERN}{{1,8}})"
    rf"@(?:[\p{{L}}\p{{M}}0-9-]{{1,63}}\.){{1,8}}(?:[A-Za-z]{{2,24}}|{LETTER}{{2,24}}|{UNSPACED_SCRIPT_PATTERN}{{2}})",
    digits=lambda value: F.transform(
        _email_chars(value), lambda char: F.ascii(char) - _find_alphabet(char)[0]
    ),
    radices=lambda value: F.transform(
        _email_chars(value), lambda char: _find_alphabet(char)[1]
    ),
    write=_format_email,
)
IBAN = _iban_format(
    f"(?=[A-Z]{{2}}[0-9]{{2}})(?:{_build_country_pattern(IBAN_COUNTRIES_BY_LENGTH, ' ?[A-Z0-9]')})"
)
UNLISTED_IBAN = _iban_format(
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
)
# The first digit identifies the card network and is preserved. A year followed by three groups of a card number
# passes the Luhn check 10% of the time, so numbers without a major network's prefix are low-confidence matches.
CARD = replace(
    _decimal_format(
        "card",
        "[1-9](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})",
        lambda value: F.call_function("luhn_check", _strip_non_digits(value)),
        kept_first=1,
        check_digit=_luhn_check_digit,
    ),
    is_doubtful=lambda value: ~value.rlike("^(?:2[2-7]|[3-6])"),
)
# Each octet keeps its number of digits.
IPV4 = PiiFormat(
    "ipv4",
    rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
    digits=lambda value: F.transform(
        _extract_int_fields(value, "[0-9]+"),
        lambda octet: octet - _choose_by_octet_width(octet, 0, 10, 100),
    ),
    radices=lambda value: F.transform(
        _extract_int_fields(value, "[0-9]+"),
        lambda octet: _choose_by_octet_width(octet, 10, 90, 156),
    ),
    write=_format_ipv4,
)
# No field can be zero, and the area number cannot be 666 or above 899.
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    digits=_ssn_digits,
    radices=lambda value: F.lit([898, 99, 9999]),
    write=_format_ssn,
)
# A country code or parentheses identify a phone number even if mistyped. Otherwise the area code must start with 2-9.
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"\+1(?:[ .-]?[0-9]{3}){2}[ .-]?[0-9]{4}"
    r"|(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
    digits=_national_phone_digits,
    radices=lambda value: _choose_by_phone_position(value, 8, 2, 10),
    write=_format_national_phone,
)
# The first three digits contain the country code and are preserved. If the code does not determine the length, the
# match ends with the group containing the eleventh digit, to avoid consuming an adjacent number.
INTERNATIONAL_PHONE = _decimal_format(
    "phone",
    rf"\+(?:{_build_country_pattern(PHONE_COUNTRIES_BY_LENGTH, '[ .-]?[0-9]')}|[2-9](?:[ .-]?[0-9]){{10,14}}?)(?!-[0-9])"
    r"|\+[2-9](?:[ .-]?[0-9]){7,14}",
    lambda value: F.lit(True),
    kept_first=3,
)
