"""Exceptions that fail a job, so incorrect or partial results are never mistaken for valid ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


class QuaysideError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(QuaysideError):
    """A required table, file or upstream stage output is missing or empty."""


class FailedPeriodsError(QuaysideError):
    """A job finished with failures in some periods; ``reasons`` maps each failed period to its cause."""

    def __init__(self, reasons: Mapping[str, str]):
        self.reasons = dict(reasons)
        super().__init__(
            "; ".join(
                f"{period} failed: {reason}"
                for period, reason in sorted(reasons.items())
            )
        )


class MissingColumnsError(QuaysideError):
    """An input is missing required columns; ``columns`` lists all of them."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class LoadReconciliationError(QuaysideError):
    """A load's output does not match its input. ``gaps`` holds the missing row count and amount per affected source."""

    def __init__(self, gaps: Mapping[str, tuple], metrics_path: str):
        self.gaps = dict(gaps)
        details = (
            f"{source} ({row_count} rows, {amount})"
            for source, (row_count, amount) in gaps.items()
        )
        super().__init__(
            f"unaccounted for: {', '.join(details)}; nothing is published, see {metrics_path}"
        )
