"""Job date ranges and reporting periods."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from copydesk.functions.dates import day_literal, timestamp_ntz_literal

NEWSROOM_ZONE = ZoneInfo("Europe/Madrid")
ONE_DAY = timedelta(days=1)


class Grain(StrEnum):
    """The length of a reporting period. Weeks run from Monday to Sunday."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def table_name(self, base_name: str) -> str:
        """Suffix a table name with this grain, so that weekly and monthly runs use separate tables."""
        return f"{base_name}_daily" if self is Grain.DAY else f"{base_name}_{self}ly"

    def first_day(self, day: date) -> date:
        """Return the first day of the period containing `day`."""
        if self is Grain.MONTH:
            return day.replace(day=1)
        return day - timedelta(days=day.weekday()) if self is Grain.WEEK else day

    def last_day(self, day: date) -> date:
        """Return the last day of the period containing `day`."""
        if self is Grain.MONTH:
            return day.replace(day=monthrange(day.year, day.month)[1])
        return day + timedelta(days=6 - day.weekday()) if self is Grain.WEEK else day


@dataclass(frozen=True)
class Span:
    """An inclusive date range from `start` to `end`, reported at `grain`. It may cover partial or multiple periods."""

    grain: Grain
    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "grain", Grain(self.grain))
        if self.start > self.end:
            raise ValueError(
                f"The span starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def previous(cls, grain: Grain, as_of: date | None = None) -> Span:
        """Return the last complete period before `as_of`, which defaults to today in the newsroom time zone."""
        grain = Grain(grain)
        end = grain.first_day(as_of or datetime.now(NEWSROOM_ZONE).date()) - ONE_DAY
        return cls(grain, grain.first_day(end), end)

    def table_name(self, base_name: str) -> str:
        """Build a table name scoped to this span's grain and dates."""
        return (
            f"{self.grain.table_name(base_name)}_{self.start:%Y%m%d}_{self.end:%Y%m%d}"
        )

    def whole_periods(self) -> Span:
        """Return the span expanded to period boundaries."""
        return Span(
            self.grain, self.grain.first_day(self.start), self.grain.last_day(self.end)
        )

    def days(self) -> list[date]:
        return [
            self.start + offset * ONE_DAY
            for offset in range((self.end - self.start).days + 1)
        ]

    def holds(self, day_column: str = "day_date") -> Column:
        """Return a predicate for dates within the span. The bounds are literals to allow predicate pushdown."""
        return F.col(day_column).between(day_literal(self.start), day_literal(self.end))

    def reaches(self, timestamp_column: str = "updated_at") -> Column:
        """Return a predicate for timestamps on or before the span's last day, with no lower bound."""
        return F.col(timestamp_column) < timestamp_ntz_literal(self.end + ONE_DAY)
