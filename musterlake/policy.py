"""The employer's business definitions: salary bands, tenure categories and default labels."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scale:
    """Contiguous labelled ranges. ``starts`` holds the inclusive lower bound of every range except the first."""

    labels: tuple[str, ...]
    starts: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.starts) + 1 or list(self.starts) != sorted(
            set(self.starts)
        ):
            raise ValueError(
                "a scale needs ascending starts and one label more than starts"
            )


# Salary band labels for reports, and the lower bound (annual salary in ZAR) of each band after the first.
SALARY_BANDS = Scale(
    labels=(
        "Entry Level (< R400k)",
        "Mid Level (R400k-R700k)",
        "Senior (R700k-R1M)",
        "Executive (R1M-R1.3M)",
        "C-Suite (>= R1.3M)",
    ),
    starts=(400_000, 700_000, 1_000_000, 1_300_000),
)

# Tenure category labels for reports, and the lower bound (days of service) of each category after the first.
TENURE_CATEGORIES = Scale(
    labels=("Entry Level", "Mid Level", "Senior Level"), starts=(730, 1825)
)

# Expected annual salary range in ZAR (inclusive). Values outside it trigger a warning.
PLAUSIBLE_SALARY = (250_000, 2_000_000)

DAYS_PER_YEAR = 365.25

# Default labels for missing values.
UNKNOWN = "Unknown"
NOT_SPECIFIED = "Not Specified"
DEFAULT_LABELS = {
    "department": UNKNOWN,
    "job_title": NOT_SPECIFIED,
    "location": UNKNOWN,
    "status": UNKNOWN,
}
