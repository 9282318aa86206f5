"""Column expressions for repository names and hourly file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    split,
    substring_index,
    when,
)

from starwake.clock import hour_file_pattern
from starwake.defaults import ARCHIVE_SUFFIX
from starwake.functions.time import as_column, at_hour, hour_of_day, utc_date


def owner_part(repo_name: Column | str) -> Column:
    """Return the text before the first slash (possibly empty), or null if there is no slash."""
    repo_name = as_column(repo_name)
    return when(repo_name.contains("/"), substring_index(repo_name, "/", 1))


def name_part(repo_name: Column | str) -> Column:
    """Return the text after the first slash (possibly empty), or null if there is no slash."""
    return get(split(repo_name, "/", 2), 1)


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash or backslash."""
    return substring_index(substring_index(path, "/", -1), "\\", -1)


def file_name_of_hour(hour: Column | str, suffix: str = ARCHIVE_SUFFIX) -> Column:
    """Format the hour as YYYY-MM-DD-H in UTC plus the suffix; the hour is not zero-padded."""
    date_str = utc_date(hour).cast("string")
    hour_str = hour_of_day(hour).cast("string")
    return concat(date_str, lit("-"), hour_str, lit(suffix))


def hour_of_file_name(
    file_name: Column | str, suffix: str = ARCHIVE_SUFFIX, allow_padding: bool = False
) -> Column:
    """Parse the UTC hour from a file name; return null if the name or its date is invalid."""
    pattern = rf"\A{hour_file_pattern(suffix, allow_padding)}\z"
    day = regexp_extract(file_name, pattern, 1).try_cast("date")
    return at_hour(day, regexp_extract(file_name, pattern, 2).try_cast("int"))
