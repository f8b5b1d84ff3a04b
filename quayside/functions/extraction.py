"""Regex-based field extraction from the text of declarations and vendor bills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import (
    NO_DATA,
    ColumnOrName,
    as_column,
    empty_to_null,
    stripped,
)

# Regex flags: Unicode-aware character classes, and "\n" as the only line terminator.
REGEX_FLAGS = "(?Ud)"

# Patterns for the labelled fields of a printed declaration. Later patterns in a list are fallbacks.
DECLARATION_FIELDS = {
    "declaration_no": [r"PEDIMENTO:\s*(\d[\d\s]*)"],
    "customs_office": [r"ADUANA:\s*(\d+)"],
    "licence": [r"PATENTE:\s*(\d+)"],
    "entry_date": [r"ENTRADA:\s*(\d{2}/\d{2}/\d{4})"],
    "pay_date": [r"\bPAGO:\s*(\d{2}/\d{2}/\d{4})"],
    "amount_paid": [r"IMPORTE PAGADO:\s*\$\s*([\d,.]+)"],
}
# Matches a declaration's tariff line and captures the description on the next line.
DECLARATION_ITEM_PATTERN = r"(?m)^\d+\s+\d{8}\s+[\d\s.,A-Z]+\n([A-ZÁÉÍÓÚÑ][^\n]{3,})"

# Patterns for the vendor, payment date and item descriptions on a vendor bill.
BILL_VENDOR_PATTERN = r"(?i)PROVEEDOR:\s*(.*)"
BILL_PAY_DATE_PATTERN = r"PAGO\s+(\d{2}/\d{2}/\d{4})"
BILL_ITEM_PATTERN = r"\d{3}\s+\d{8}\s+.*?\n\s*(.*?)\n"


def is_pdf(filename: ColumnOrName) -> Column:
    """Check whether a filename ends in ``.pdf``, ignoring case."""
    return F.lower(filename).endswith(".pdf")


def reference_from_filename(filename: ColumnOrName) -> Column:
    """Extract the leading shipment reference from a filename, falling back to the name without ``.pdf``."""
    reference = empty_to_null(F.regexp_extract(filename, r"\A[A-Za-z]+[0-9]+", 0))
    return F.coalesce(F.upper(reference), F.replace(filename, F.lit(".pdf")))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the stripped (possibly empty) capture group of the first match, or null if there is no match."""
    pattern = REGEX_FLAGS + pattern
    return F.when(
        as_column(text).rlike(pattern), stripped(F.regexp_extract(text, pattern, 1))
    )


def extract_fields(
    text: ColumnOrName,
    patterns: Mapping[str, Sequence[str]] = DECLARATION_FIELDS,
    default: str = NO_DATA,
) -> dict[str, Column]:
    """Extract each field with its first matching pattern, ignoring case. Unmatched fields get ``default``."""
    return {
        field: F.coalesce(
            *(first_match(text, "(?i)" + pattern) for pattern in field_patterns),
            F.lit(default),
        )
        for field, field_patterns in patterns.items()
    }


def extract_line_items(
    text: ColumnOrName, pattern: str = DECLARATION_ITEM_PATTERN
) -> Column:
    """Extract all item descriptions in order and join them with slashes. Returns null if there are none."""
    items = F.transform(
        F.regexp_extract_all(text, F.lit(REGEX_FLAGS + pattern), 1), stripped
    )
    return F.array_join(F.nullif(items, F.array()), " / ")


def extract_repair_fields(text: ColumnOrName) -> dict[str, Column]:
    """Extract ``vendor``, ``pay_date`` and ``goods`` from a vendor bill. Missing fields are null."""
    return {
        "vendor": first_match(text, BILL_VENDOR_PATTERN),
        "pay_date": first_match(text, BILL_PAY_DATE_PATTERN),
        "goods": extract_line_items(text, BILL_ITEM_PATTERN),
    }
