"""Default parameters of the standard reports.

The reports in ``clubpulse.plans.reports`` bind these when run for a folder of
tables; the reference SQL beside each operator uses the same values.
"""

import datetime as dt

REPORT_DATE = dt.date(2026, 2, 10)
ACTIVITY_ID = 1
SEARCH_TEXT = "jose"
EXPECTED_PER_WEEK = 3
EVENT_RANGE_START = dt.datetime(2024, 11, 1)
EVENT_RANGE_END = dt.datetime(2026, 3, 1, 23, 59, 59)
DAY_RANGE_START = dt.date(2024, 11, 1)
DAY_RANGE_END = dt.date(2026, 3, 1)
CHURN_CUTOFF = dt.date(2025, 12, 1)
NO_SHOW_CUTOFF = dt.date(2025, 11, 1)


# Session setting that overrides the report date of the standard runs
# (``yyyy-MM-dd``), e.g. today's date for a nightly job.
AS_OF_SETTING = "clubpulse.asOf"


def report_date(spark) -> dt.date:
    """The report date for the standard runs: the session setting when
    present, else ``REPORT_DATE``."""
    value = spark.conf.get(AS_OF_SETTING, None)
    return dt.date.fromisoformat(value) if value else REPORT_DATE


def days_before(days: int, as_of: dt.date = REPORT_DATE) -> str:
    """Midnight ``days`` before ``as_of`` as SQL timestamp text."""
    return (as_of - dt.timedelta(days=days)).isoformat() + " 00:00:00"


def day_after(as_of: dt.date = REPORT_DATE) -> str:
    return (as_of + dt.timedelta(days=1)).isoformat() + " 00:00:00"
