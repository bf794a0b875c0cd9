"""Default date ranges and run dates for the queries."""

from datetime import date

from copydesk.periods import Grain, Span

FIRST_DAY = date(2024, 11, 1)
LAST_DAY = date(2025, 2, 28)

DAILY_SPAN = Span(Grain.DAY, FIRST_DAY, LAST_DAY)
WEEKLY_SPAN = Span(Grain.WEEK, FIRST_DAY, LAST_DAY)
MONTHLY_SPAN = Span(Grain.MONTH, FIRST_DAY, LAST_DAY)

MONTHLY_RUN_DAY = date(2025, 2, 1)
WEEKLY_RUN_DAY = date(2025, 1, 6)
