"""The reporting scope: a period with inclusive bounds and an ``as_of`` instant."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def utc(*args: int) -> datetime:
    """A UTC datetime from its parts."""
    return datetime(*args, tzinfo=UTC)


def ts(value: datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value)


@dataclass(frozen=True)
class Scope:
    """Period ``[start, end]`` (both inclusive) and the instant the report is made."""

    start: datetime
    end: datetime
    as_of: datetime

    @classmethod
    def calendar_year(cls, year: int, as_of: datetime | None = None) -> "Scope":
        start = utc(year, 1, 1)
        end = utc(year + 1, 1, 1) - timedelta(microseconds=1)
        return cls(start, end, as_of or end)

    def contains(self, c: Column | str) -> Column:
        """``c`` lies in the period; null never does."""
        col = F.col(c) if isinstance(c, str) else c
        return col.between(ts(self.start), ts(self.end))

    def forecast_month(self) -> tuple[datetime, datetime]:
        """The ``as_of`` month: the 1st 00:00 through the next month's first instant, inclusive."""
        a = self.as_of.astimezone(UTC)
        start = utc(a.year, a.month, 1)
        nxt = utc(a.year + (a.month == 12), a.month % 12 + 1, 1)
        return start, nxt
