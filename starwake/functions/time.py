"""UTC calendar arithmetic on timestamp columns.

Spark's ``date_trunc``, ``to_date`` and day intervals depend on the session time zone. These
expressions use epoch seconds instead, so results are the same in any session.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from starwake.clock import Instant, Period, latest_final_hour, utc

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_BUCKET_SECONDS = {"hour": HOUR_SECONDS, "day": DAY_SECONDS, "week": 7 * DAY_SECONDS}
_FIRST_MONDAY = 4 * DAY_SECONDS

# ISO 8601 timestamp with a time zone. Groups: year, month, day, hour, minute, second, fraction.
_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)"
_ISO_COMMON_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}\z"
_ISO_GENERAL_PATTERN = rf"\A(?!0000)(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_ZONE}\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def time_bucket(timestamp: Column | str, freq: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour, day or week (Monday)."""
    if freq not in _BUCKET_SECONDS:
        raise ValueError(
            f"freq must be one of {', '.join(_BUCKET_SECONDS)}, got {freq!r}"
        )
    seconds = unix_seconds(timestamp)
    aligned = seconds - _FIRST_MONDAY if freq == "week" else seconds
    return timestamp_seconds(seconds - pmod(aligned, lit(_BUCKET_SECONDS[freq])))


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def from_hour_number(epoch_hours: Column | str) -> Column:
    """Convert epoch hours to a timestamp; the inverse of :func:`hour_number`."""
    return timestamp_seconds(as_column(epoch_hours).cast("bigint") * HOUR_SECONDS)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(hour_number(timestamp), lit(24))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS))


def at_hour(day: Column | str, hour: Column | int = 0) -> Column:
    """Build a timestamp from a UTC date and an hour of day."""
    return from_hour_number(unix_date(day) * 24 + hour)


def within(timestamp: Column | str, period: Period) -> Column:
    """Check whether the timestamp is in the period. Both bounds push down to Parquet scans."""
    timestamp = as_column(timestamp)
    return (timestamp >= lit(period.since)) & (timestamp < lit(period.until))


def is_in_hours(column_name: str, hours: Iterable[datetime]) -> Column:
    """Check whether the column value is in ``hours``. The filter pushes down to Parquet scans."""
    # One SQL string is much faster to build than thousands of literal columns.
    in_list = ", ".join(f"TIMESTAMP_LTZ '{utc(hour).isoformat()}'" for hour in hours)
    return expr(f"`{column_name}` IN ({in_list})") if in_list else lit(False)


def is_final(hour: Column | str, as_of: Instant) -> Column:
    """Check whether the hour started long enough before ``as_of`` to be stored as final."""
    return as_column(hour) <= lit(latest_final_hour(as_of))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros, lit(HOUR_SECONDS * 1_000_000))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset; return null for anything else.

    A plain cast accepts partial dates and times without a zone. It also rejects the compact and
    minute-precision formats, so those are normalized before casting.
    """
    text = as_column(text)
    normalized = regexp_replace(
        regexp_replace(text, _ISO_GENERAL_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
        r":\.",
        ":00.",
    )
    iso_text = when(text.rlike(_ISO_COMMON_PATTERN), text).when(
        text.rlike(_ISO_GENERAL_PATTERN), normalized
    )
    return iso_text.try_cast("timestamp")


def format_instant(timestamp: Column | str) -> Column:
    """Format the timestamp as YYYY-MM-DDTHH:MM:SSZ, without fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(translate(utc_text, " ", "T"), lit("Z"))
