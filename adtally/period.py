"""Default reporting period for the predefined queries, in UTC. The underlying functions accept any dates."""

from datetime import datetime, timedelta

WEEK = timedelta(weeks=1)
TWO_WEEKS = timedelta(weeks=2)

PERIOD_END = datetime(2024, 2, 26)
LAST_WEEK_START = PERIOD_END - WEEK
LAST_TWO_WEEKS_START = PERIOD_END - TWO_WEEKS
