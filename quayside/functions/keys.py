"""Join and grouping keys. Empty keys are converted to null so that blanks never match in a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import (
    ColumnOrName,
    as_column,
    empty_to_null,
    normalize_text,
    null_to_empty,
    sentinel_to_null,
    stripped,
)

KEY_SEPARATOR = "||"
DECLARATION_SERIAL_LENGTH = 7


def normalized_key(text: ColumnOrName) -> Column:
    """Build a trimmed, uppercase key from database text."""
    return empty_to_null(normalize_text(text))


def non_placeholder_key(text: ColumnOrName) -> Column:
    """Build a key like ``normalized_key``, but also return null for placeholders such as ``S/D``."""
    return normalize_text(sentinel_to_null(text))


def stripped_key(text: ColumnOrName) -> Column:
    """Build a key from spreadsheet or portal text, which may also be padded with tabs and non-breaking spaces."""
    return empty_to_null(F.upper(stripped(text)))


def reference_key(reference: ColumnOrName) -> Column:
    """Normalize a shipment reference and remove slashes, which source systems use inconsistently."""
    return empty_to_null(F.replace(normalize_text(reference), F.lit("/")))


def declaration_key(declaration_no: ColumnOrName) -> Column:
    """Extract the trailing serial of a declaration number, the only part that some systems store."""
    return empty_to_null(
        F.substring(
            normalize_text(declaration_no),
            -DECLARATION_SERIAL_LENGTH,
            DECLARATION_SERIAL_LENGTH,
        )
    )


def invoice_number(
    series: ColumnOrName = "invoice_series", folio: ColumnOrName = "invoice_folio"
) -> Column:
    """Build the printed agency invoice number: the first character of the series plus the folio. May be empty."""
    return F.concat_ws(
        "", F.substring(normalize_text(series), 1, 1), normalize_text(folio)
    )


def invoice_key(
    series: ColumnOrName = "invoice_series", folio: ColumnOrName = "invoice_folio"
) -> Column:
    """Return ``invoice_number`` as a join key, or null if the invoice has no folio yet."""
    return F.when(F.trim(folio) != "", invoice_number(series, folio))


def header_key(
    prefix: ColumnOrName = "prefix", folio: ColumnOrName = "folio"
) -> Column:
    """Build an invoice header's join key, matching ``invoice_key``."""
    return empty_to_null(
        F.concat_ws("", normalize_text(prefix), as_column(folio).cast("string"))
    )


def composite_key(*columns: ColumnOrName) -> Column:
    """Concatenate columns into one key, preserving the position of empty values. Returns null if all are empty."""
    concatenated = F.concat_ws(
        KEY_SEPARATOR, *(null_to_empty(stripped(column)) for column in columns)
    )
    return F.nullif(F.upper(concatenated), F.lit(KEY_SEPARATOR * (len(columns) - 1)))
