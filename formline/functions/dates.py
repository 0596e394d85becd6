"""Kickoff time parsing and date arithmetic.

Timestamps are timezone-naive wall-clock values (`timestamp_ntz`). Nothing here depends on the
session time zone, so daylight saving time never shifts a kickoff.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column

LEAGUE_TIME_ZONE = "America/New_York"
SECONDS_PER_HOUR, SECONDS_PER_DAY = 3_600, 86_400

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Games in these months (exact, case-sensitive match) fall in the year after the season started.
ROLLOVER_MONTHS = ("January", "February")
# Restrict years to the nanosecond timestamp range so that any consumer can read a kickoff.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DAY_OF_MONTH_PATTERN = r"^\s*+[A-Za-z]++\s++(\d{1,2})\s*+\z"
_HOUR_PATTERN = r"^\s*+(0?[1-9]|1[0-2]):[0-5]?\d[AaPp][Mm]\s*+\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, converting timezone-aware values to league time first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(ZoneInfo(LEAGUE_TIME_ZONE)).replace(
            tzinfo=None
        )
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def get_today_cutoff(time_zone: str = LEAGUE_TIME_ZONE) -> datetime:
    """Return the start of the current day in `time_zone` as a naive datetime."""
    today = datetime.now(ZoneInfo(time_zone))
    return datetime(today.year, today.month, today.day)


def _extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_month_name(date: ColumnOrName) -> Column:
    """Extract the leading letters of a date such as "September 7", or null if there are none."""
    return _extract_or_null(date, r"^\s*+([A-Za-z]+)")


def calendar_year(season: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the calendar year for a season and month name."""
    return as_column(season) + F.when(
        as_column(month).isin(*ROLLOVER_MONTHS), 1
    ).otherwise(0)


def parse_kickoff(
    date: ColumnOrName, time: ColumnOrName, season: ColumnOrName
) -> Column:
    """Parse a kickoff from "January 4", "1:00PM ET" and a numeric season; null if any is invalid."""
    month = extract_month_name(date)
    time_text = F.replace(time, F.lit("ET"))
    year = calendar_year(as_column(season).cast("bigint"), month)
    # The day and hour patterns validate the full strings, so the other parts can be parsed leniently.
    pm_offset = F.when(time_text.contains("P") | time_text.contains("p"), 12).otherwise(
        0
    )
    return F.try_make_timestamp_ntz(
        F.when(year.between(FIRST_YEAR, LAST_YEAR), year).cast("int"),
        F.array_position(F.lit(list(MONTHS)), F.lower(month)).cast("int"),
        _extract_or_null(date, _DAY_OF_MONTH_PATTERN).cast("int"),
        _extract_or_null(time_text, _HOUR_PATTERN).cast("int") % 12 + pm_offset,
        _extract_or_null(time_text, r":(\d\d?)").cast("int"),
        F.lit(0),
    )


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def format_date_key(timestamp: ColumnOrName) -> Column:
    """Format the date as yyyy-MM-dd."""
    return to_calendar_date(timestamp).cast("string")


def format_weekday(timestamp: ColumnOrName) -> Column:
    """Return the three-letter English weekday name, such as Sun."""
    return F.dayname(to_calendar_date(timestamp))


def ceil_to_midnight(timestamp: ColumnOrName) -> Column:
    """Round a timestamp up to midnight, giving the first daily cutoff that includes it."""
    prev_microsecond = as_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")
    return F.date_add(to_calendar_date(prev_microsecond), 1).cast("timestamp_ntz")


def to_local_time(
    utc_timestamp: ColumnOrName, time_zone: str = LEAGUE_TIME_ZONE
) -> Column:
    """Convert a UTC timestamp to wall-clock time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), as_column(utc_timestamp))


def to_local_midnight(
    utc_timestamp: ColumnOrName, time_zone: str = LEAGUE_TIME_ZONE
) -> Column:
    """Convert a UTC timestamp to `time_zone` and truncate it to the start of the day."""
    return to_calendar_date(to_local_time(utc_timestamp, time_zone)).cast(
        "timestamp_ntz"
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from `start` to `end`. For example, 6 days 16 hours returns 6."""
    return (elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("int")
