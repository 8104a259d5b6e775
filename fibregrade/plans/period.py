"""Default reporting dates for plans. All are fixed and independent of the system clock."""

from datetime import date, datetime, timezone

from fibregrade.rules import DEFAULT_RULES, Cycle

REFRESH_TIME = datetime(2024, 1, 30, 18, 29, 30, tzinfo=timezone.utc)
BUSINESS_DATE = DEFAULT_RULES.business_date(REFRESH_TIME)

# The most recently completed billing cycle.
SETTLED_CYCLE = Cycle.holding(BUSINESS_DATE).previous

# As-of date of the earlier device lists used for follow-up.
FOLLOW_UP_DATE = date(2024, 1, 18)

# Cutoff dates for splitting stored feeds into batches for replay.
VERSION_CUTOFFS = (date(2024, 1, 16),)
PING_LOAD_CUTOFFS = (date(2024, 1, 24),)
PING_DELIVERY_CUTOFFS = (date(2024, 1, 12), date(2024, 1, 24))
