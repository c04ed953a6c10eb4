"""The date range covered by a statement or report."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

# The portal has no movements before this date.
FIRST_DAY = date(2017, 1, 1)
# Date of the latest accounting close, and the default as-of date for reports.
CLOSED_ON = date(2024, 12, 31)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    @classmethod
    def checked(
        cls,
        start: date | None = None,
        end: date | None = None,
        today: date | None = None,
    ) -> "Period":
        """Build a validated period, defaulting to ``FIRST_DAY`` through yesterday.

        Raises ``ValueError`` if the period is reversed or out of range.
        """
        today = today or datetime.now(UTC).date()
        start = start or FIRST_DAY
        end = end or today - timedelta(days=1)
        if start < FIRST_DAY:
            raise ValueError(f"the period starts on {start}, before {FIRST_DAY}")
        if start > end:
            raise ValueError(f"the period starts on {start}, after its end on {end}")
        if end > today:
            raise ValueError(f"the period ends on {end}, in the future")
        return cls(start, end)
