"""Date and time column expressions.

All functions assume the session time zone is UTC (``session.SESSION_DEFAULTS``);
instants are ``timestamp`` values and calendar days ``date`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# The archive's posting-time format, e.g. "Tue Jun 16 21:30:00 +0000 2015".
# Names are English and may come in any letter case; fields are separated by
# single spaces; the offset is always +0000.
_CREATED_AT_PATTERN = (
    r"^(?i)(mon|tue|wed|thu|fri|sat|sun) "
    r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) "
    r"(\d{2}) (\d{2}:\d{2}:\d{2}) \+0000 (\d{4})\z"
)


def parse_post_timestamp(text: Column) -> Column:
    """Parse a posting time like ``Tue Jun 16 21:30:00 +0000 2015``.

    Returns null when the text is null, has another layout, or names an
    impossible date or time. Spark cannot parse weekday names, so the
    weekday is checked by the pattern and the rest rebuilt for parsing.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _CREATED_AT_PATTERN, i)

    rebuilt = F.concat_ws(" ", part(5), F.initcap(part(2)), part(3), part(4), F.lit("+0000"))
    return F.when(
        text.rlike(_CREATED_AT_PATTERN),
        F.try_to_timestamp(rebuilt, F.lit("yyyy MMM dd HH:mm:ss Z")),
    )


def shift_hours(ts: Column, hours: int) -> Column:
    """Move an instant by a whole number of hours (negative goes back)."""
    return ts + F.make_dt_interval(hours=F.lit(hours))


def local_date(ts: Column, zone: str = NEW_YORK) -> Column:
    """Calendar date of an instant on the wall clock of ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_midnight(day: Column, zone: str = NEW_YORK) -> Column:
    """UTC instant of midnight at the start of ``day`` in ``zone``."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", ts)


def session_date(ts: Column, close_hour: int = 16, zone: str = NEW_YORK) -> Column:
    """First date whose closing hour in ``zone`` isn't before an instant."""
    just_over = F.make_dt_interval(hours=F.lit(close_hour), secs=F.lit(0.000001))
    return F.date_add(F.to_date(F.from_utc_timestamp(ts, zone) - just_over), 1)
