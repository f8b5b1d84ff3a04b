"""Row-level business rules for customs operations.

Arguments default to the columns of the operations view.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.money import MONEY_TOTAL, or_zero
from quayside.functions.text import (
    ColumnOrName,
    as_column,
    contains_any,
    empty_to_null,
    normalize_text,
    is_blank,
    null_to_empty,
    starts_with_any,
    stripped,
)

CORRESPONDENTS = "CORRESPONSALIAS"
ON_TIME, DELAYED = "ON TIME", "DELAYED"
FINANCED = "FINANCIADO"
PAID_DIRECTLY = "PECE"
NO_TIER = "SIN CLASIFICAR"

# Reference prefixes of the two correspondents with downloadable documents: one publishes
# declarations, the other lists its vendor bills on a portal.
DECLARATION_PREFIX, PORTAL_PREFIX = "LT", "MNS"
DOCUMENTED_PREFIXES = (DECLARATION_PREFIX, PORTAL_PREFIX)

# Branch type for each of the broker's own branches.
OWN_BRANCH_TYPES = {
    "CIUDAD DE MÉXICO": "AÉREO AICM",
    "AIFA ESTADO DE MEXICO": "AÉREO AIFA",
    "VERACRUZ": "MARÍTIMO VERACRUZ",
}
# Fallback branch types, keyed by a substring of the reference. The first matching entry takes precedence.
REFERENCE_BRANCH_TYPES = {DECLARATION_PREFIX: "LAREDO", PORTAL_PREFIX: "MANZANILLO"}
# Business days allowed from entry to crossing, by branch type.
CROSSING_TARGETS = {"AÉREO AICM": 3, "AÉREO AIFA": 3}
DEFAULT_CROSSING_TARGET = 5

TAX_COLUMNS = (
    "duty",
    "surcharge",
    "processing_fee",
    "vat",
    "prevalidation",
    "prevalidation_vat",
)
# The agency advances taxes in this range; at or above the threshold, the client pays directly.
FINANCED_RANGE = (1, 24_999)
DIRECT_THRESHOLD = 25_000

# Captures the count, container type and optional pallets, e.g. "2 CONTENEDORES 40HC (20 PALLETS)".
CONTAINER_PATTERN = r"(\d+)\s+CONTENEDORES?\s+([^()]+?)(?:\s*\(([^()]+)\))?"
# Maps each duration bucket's inclusive upper bound, in days, to its report label.
DURATION_BANDS = {
    1: "1 día o menos",
    3: "2 a 3 días",
    5: "4 a 5 días",
    10: "6 a 10 días",
    15: "11 a 15 días",
}


def is_correspondent(branch: ColumnOrName = "branch") -> Column:
    """Check whether another agency handled the operation. Never returns null."""
    return normalize_text(branch).eqNullSafe(CORRESPONDENTS)


def effective_pay_date(
    branch: ColumnOrName = "branch",
    own_date: ColumnOrName = "pay_date",
    partner_date: ColumnOrName = "partner_pay_date",
) -> Column:
    """Return the duty payment date recorded by the agency that handled the operation, with no fallback."""
    return F.when(is_correspondent(branch), as_column(partner_date)).otherwise(
        as_column(own_date)
    )


def branch_type(
    branch: ColumnOrName = "branch", reference: ColumnOrName = "reference"
) -> Column:
    """Return the air, sea or border office that the operation is reported under."""
    branch_name = normalize_text(branch)
    return F.coalesce(
        *(
            F.when(branch_name == own_branch, label)
            for own_branch, label in OWN_BRANCH_TYPES.items()
        ),
        *(
            F.when(contains_any(reference, substring), label)
            for substring, label in REFERENCE_BRANCH_TYPES.items()
        ),
        F.lit(CORRESPONDENTS),
    )


def total_taxes(columns: Sequence[ColumnOrName] = TAX_COLUMNS) -> Column:
    """Sum a declaration's duties and taxes, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns)).cast(MONEY_TOTAL)


def funding_tier(taxes: ColumnOrName = "taxes") -> Column:
    """Classify taxes as agency-financed or client-paid. Amounts outside both ranges get ``NO_TIER``."""
    amount = as_column(taxes)
    return (
        F.when(amount.between(*FINANCED_RANGE), FINANCED)
        .when(amount >= DIRECT_THRESHOLD, PAID_DIRECTLY)
        .otherwise(NO_TIER)
    )


def is_amendment(code: ColumnOrName = "declaration_code") -> Column:
    """Check whether the declaration amends an earlier one. Returns null if the code is null."""
    return starts_with_any(code, "R")


def split_amendments(
    code: ColumnOrName = "declaration_code",
    declaration_no: ColumnOrName = "declaration_no",
) -> dict[str, Column]:
    """Assign the declaration number to ``original_no`` or ``amended_no``. Both are null if the code is null."""
    is_amended = is_amendment(code)
    declaration_no = as_column(declaration_no)
    return {
        "original_no": F.when(~is_amended, declaration_no),
        "amended_no": F.when(is_amended, declaration_no),
    }


def delay_reason(
    reason_code: ColumnOrName = "delay_reason",
    free_text: ColumnOrName = "delay_reason_other",
) -> Column:
    """Return the delay reason code, or the free-text reason if the code is ``OTRO`` (other)."""
    return F.when(
        normalize_text(reason_code) == "OTRO", as_column(free_text)
    ).otherwise(as_column(reason_code))


def completeness_code(
    delivery_text: ColumnOrName, delivered_on: ColumnOrName, invoice_text: ColumnOrName
) -> Column:
    """Return 1 if delivered and invoiced, 2 if a delivery is recorded without an invoice, otherwise 0."""
    return (
        F.when(is_blank(delivery_text), 0)
        .when(F.isnull(invoice_text), 2)
        .when(F.isnotnull(delivered_on), 1)
        .otherwise(0)
    )


def completeness_status(completeness: ColumnOrName = "completeness") -> Column:
    """Return the client report status: on time if delivered and invoiced, otherwise delayed."""
    return F.when(as_column(completeness) == 1, ON_TIME).otherwise(DELAYED)


def target_status(
    days: ColumnOrName,
    type_col: ColumnOrName,
    targets: Mapping[str, int] = CROSSING_TARGETS,
    default: int = DEFAULT_CROSSING_TARGET,
) -> Column:
    """Return the strict status: on time if ``days`` meets the crossing target for the branch type in ``type_col``."""
    type_col = as_column(type_col)
    target_days = F.coalesce(
        *(F.when(type_col == name, limit) for name, limit in targets.items()),
        F.lit(default),
    )
    return F.when(as_column(days) <= target_days, ON_TIME).otherwise(DELAYED)


def duration_bucket(
    days: ColumnOrName, over: str = "más de 16 días", invalid: str = "SIN DATO"
) -> Column:
    """Bucket a duration in whole days. Returns ``over`` above the last bucket and ``invalid`` if null or negative."""
    overflow_day = max(DURATION_BANDS) + 1
    labels = (
        DURATION_BANDS[min(bound for bound in DURATION_BANDS if bound >= day)]
        for day in range(overflow_day)
    )
    # An array lookup evaluates the duration expression once instead of once per comparison.
    index = F.least(F.greatest(days, F.lit(-1)), F.lit(overflow_day)) + 1
    return F.get(F.lit([invalid, *labels, over]), index.cast("int"))


def parse_packaging(
    packaging: ColumnOrName = "packaging", pattern: str = CONTAINER_PATTERN
) -> dict[str, Column]:
    """Parse packaging text into either loose ``packages`` or a container count, type and pallets.

    String fields that do not apply are empty strings, to match the report layout.
    """
    text = null_to_empty(stripped(packaging))
    count, container_type, pallets = (
        stripped(F.regexp_extract(text, rf"(?iU)\A{pattern}\z", i)) for i in (1, 2, 3)
    )
    is_loose = contains_any(text, "BULT") & ~contains_any(text, "CONTENEDOR")
    return {
        "stated_count": empty_to_null(count).try_cast("int"),
        "container_type": container_type,
        "pallets": pallets,
        "packages": F.when(is_loose, text).otherwise(""),
    }
