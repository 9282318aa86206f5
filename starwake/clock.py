"""UTC timestamps and half-open time intervals used as job arguments.

Jobs take an ``as_of`` time instead of reading the wall clock, so every run is reproducible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from starwake.defaults import FINAL_LAG_HOURS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

Instant = datetime | date | str


def utc(value: Instant) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight; naive times are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def parse_day(value: date | str) -> date:
    """Return a date from a ``date`` or YYYY-MM-DD string; raise ValueError for anything else."""
    if isinstance(value, str):
        return datetime.strptime(value, "%Y-%m-%d").date()
    if isinstance(value, datetime) or not isinstance(value, date):
        raise ValueError(f"expected a date or YYYY-MM-DD, got {value!r}")
    return value


def to_epoch(value: Instant) -> int:
    """Convert to whole seconds since the Unix epoch."""
    return int(utc(value).timestamp())


def from_epoch(seconds: int) -> datetime:
    """Convert Unix epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, timezone.utc)


def floor_hour(value: Instant) -> datetime:
    """Truncate to the start of the UTC hour."""
    return utc(value).replace(minute=0, second=0, microsecond=0)


def floor_day(value: Instant) -> datetime:
    """Truncate to the start of the UTC day."""
    return floor_hour(value).replace(hour=0)


def floor_week(value: Instant) -> datetime:
    """Truncate to the start of the UTC week (Monday)."""
    midnight = floor_day(value)
    return midnight - midnight.weekday() * DAY


def latest_final_hour(as_of: Instant) -> datetime:
    """Return the latest hour that is old enough to be stored as final."""
    return floor_hour(as_of) - FINAL_LAG_HOURS * HOUR


def hour_file_name(hour: Instant, suffix: str) -> str:
    """Format an hourly file name; the hour is not zero-padded."""
    hour = utc(hour)
    return f"{hour.date().isoformat()}-{hour.hour}{suffix}"


def hour_file_pattern(suffix: str, allow_padding: bool = False) -> str:
    """Build a regex for hourly file names, with capture groups for the date and hour."""
    tens = "[01]?" if allow_padding else "1?"
    return rf"((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})-({tens}[0-9]|2[0-3]){re.escape(suffix)}"


def parse_hour_file_name(
    name: str, suffix: str, allow_padding: bool = False
) -> datetime | None:
    """Parse the UTC hour from a file name; return None if the name or its date is invalid."""
    match = re.fullmatch(hour_file_pattern(suffix, allow_padding), name)
    if not match:
        return None
    try:
        return utc(parse_day(match[1])) + int(match[2]) * HOUR
    except ValueError:
        return None


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[since, until)``."""

    since: datetime
    until: datetime

    @classmethod
    def between(cls, since: Instant, until: Instant) -> Period:
        """Return the period with exactly these bounds."""
        return cls(utc(since), utc(until))

    @classmethod
    def days_from(cls, first_day: date | str, days: int) -> Period:
        """Return the period of ``days`` full UTC days starting on ``first_day``."""
        since = utc(parse_day(first_day))
        return cls(since, since + days * DAY)

    @classmethod
    def days_before(cls, as_of: Instant, days: int) -> Period:
        """Return the period covering the last ``days`` full UTC days before ``as_of``."""
        return cls.ending(floor_day(as_of), days * DAY)

    @classmethod
    def hours_before(cls, as_of: Instant, hours: int) -> Period:
        """Return the period covering the last ``hours`` full UTC hours before ``as_of``."""
        return cls.ending(floor_hour(as_of), hours * HOUR)

    @classmethod
    def ending(cls, until: Instant, duration: timedelta) -> Period:
        """Return the period of the given duration that ends exactly at ``until``."""
        return cls(utc(until) - duration, utc(until))

    def __contains__(self, timestamp: datetime) -> bool:
        return self.since <= timestamp < self.until

    def hours(self) -> list[datetime]:
        """Return the hours that start within the period, in ascending order."""
        first_hour = floor_hour(self.since)
        starts = (
            first_hour + i * HOUR for i in range((self.until - first_hour) // HOUR + 1)
        )
        return [start for start in starts if start in self]
