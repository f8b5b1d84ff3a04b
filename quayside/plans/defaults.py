"""Default dates and client scopes for the standard reports.

No job reads the system clock, so every report is reproducible.
"""

from __future__ import annotations

from datetime import date

from quayside.operators.filters import ClientScope, DateRange

# Date of the most recent accounting close.
CUT_OFF = date(2026, 8, 31)
CORRESPONDENT_YEARS = DateRange(date(2023, 1, 1), date(2024, 12, 31))
BACKLOG_DAYS = DateRange(date(2024, 1, 1), CUT_OFF)
# Models train on data known before this date and score operations entered on or after it.
TRAINING_CUT_OFF = date(2026, 1, 1)

# The client group that receives a consolidated ledger, with its reporting periods and legal entities.
CLIENT_GROUP = ClientScope(
    names=("BRUNDEX SA", "ORZIVA SA"), patterns=("QUELVAR",), unit_prefixes=("GENERAL",)
)
CLIENT_GROUP_PERIODS = ("2025-03", "2025-09", "2026-02", "2026-08")
LEGAL_ENTITIES = {
    "BRUNDEX": ClientScope(names=("BRUNDEX SA",)),
    "ORZIVA": ClientScope(names=("ORZIVA SA",)),
    "QUELVAR": ClientScope(patterns=("QUELVAR",), unit_prefixes=("GENERAL",)),
}
# Client groups that each receive a review every two months. Groups may overlap.
REVIEWED_GROUPS = {
    "QUELVAR": ClientScope(patterns=("QUELVAR",)),
    "ALIANZA": CLIENT_GROUP,
}
# Clients that receive a statement even though they are not yet in the accounting data.
NEW_CLIENTS = ("CLIENTE NUEVO SA",)
# Header of the paid date column in client workbooks. The leading space and trailing dot are intentional.
PAID_ON_HEADING = " Día de pago."
