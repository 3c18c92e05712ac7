"""The as-of date and timestamp of a pipeline run."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunClock:
    """A date and timestamp fixed per run, so tables are consistent and reruns are reproducible.

    ``as_of`` is the reference date for tenure and hire date checks. It also accepts an ISO string,
    which supports dates outside Python's range. ``run_time`` populates the audit columns.
    """

    as_of: date | str
    run_time: datetime

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @classmethod
    def now(cls) -> RunClock:
        run_time = datetime.now(timezone.utc)
        return cls(run_time.date(), run_time)

    @classmethod
    def on(cls, as_of: date) -> RunClock:
        """Return a clock set to midnight UTC on ``as_of``."""
        return cls(as_of, datetime.combine(as_of, time(), timezone.utc))

    def months_later(self, months: int) -> RunClock:
        """Return a clock ``months`` later, clamping the day to the end of the target month."""
        as_of = date.fromisoformat(str(self.as_of))
        year, month = divmod(as_of.year * 12 + as_of.month - 1 + months, 12)
        return RunClock.on(
            date(year, month + 1, min(as_of.day, monthrange(year, month + 1)[1]))
        )

    @property
    def today(self) -> Column:
        return F.lit(str(self.as_of)).cast("date")

    @property
    def stamp(self) -> Column:
        return F.lit(self.run_time.isoformat()).cast("timestamp")


# Streams accept either a fixed clock or a factory, such as ``RunClock.now``, that they call repeatedly.
Clock = RunClock | Callable[[], RunClock]


def resolve_clock(clock: Clock) -> RunClock:
    return clock() if callable(clock) else clock


# Reporting date for the built-in jobs that take only a data directory.
REPORTING_CLOCK = RunClock.on(date(2026, 5, 3))
