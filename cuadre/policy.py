"""Default business rules shared across jobs. Each can be overridden through job arguments."""

from datetime import date

# As-of date for reporting. Jobs never read the system clock, so reruns are deterministic.
CLOSING_DATE = date(2025, 12, 31)

# Earlier dates indicate a mistyped year, such as 24 or 202.
EARLIEST_PLAUSIBLE_DATE = date(2000, 1, 1)

# Minimum number of visits for a client to count as loyal.
LOYAL_VISITS = 5

# A client who is inactive for more than this many days has lapsed.
LAPSE_DAYS = 180

# Retention period for daily snapshots. A sheet not fetched within this period is stale.
RETENTION_DAYS = 3
