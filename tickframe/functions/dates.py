"""Date parsing and time bucketing. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_DAYS = 90
LOOKBACK_BUFFER_DAYS = 10

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"

# Day-first formats used by publishers, each mapped to a regex for the text between day and year.
DAY_FIRST_FORMATS = {
    "d MMM yyyy": " [A-Za-z]{3} ",
    "d MMMM yyyy": " [A-Za-z]{4,9} ",
    "d-MMM-yyyy": "-[A-Za-z]{3}-",
    "d/M/yyyy": "/[0-9]{1,2}/",
}


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as a ``yyyy-MM-dd`` date; null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first(
    text: Column, styles: tuple[str, ...] = tuple(DAY_FIRST_FORMATS)
) -> Column:
    """Parse ``text`` using one of the formats in ``styles`` or as an ISO date; null if invalid.

    Each value is parsed independently, so a column may mix formats. A regex selects the single
    format to try, because every failed parse incurs the cost of a JVM exception.
    """
    candidates = [
        F.when(
            text.rlike(rf"\A[0-9]{{1,2}}{DAY_FIRST_FORMATS[fmt]}{_YEAR_PATTERN}\z"),
            F.try_to_date(text, fmt),
        )
        for fmt in styles
    ]
    return F.coalesce(*candidates, parse_iso_date(text))


def local_date(local_time: Column) -> Column:
    """Extract the market-local date from e.g. ``2025-08-04T00:00:00+10:00``; no UTC conversion."""
    return parse_iso_date(F.substring(local_time, 1, 10))


def time_bucket(instant: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(time_bucket(instant, 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, 3_600) * 3_600)


def month_index(date: Column) -> Column:
    """Return a sequential month number, so that consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def is_in_lookback(
    date: Column,
    as_of: Column,
    days: int = LOOKBACK_DAYS,
    buffer_days: int = LOOKBACK_BUFFER_DAYS,
) -> Column:
    """Return whether ``date`` is in the ``days + buffer_days`` calendar days before ``as_of``."""
    return (date >= F.date_sub(as_of, days + buffer_days)) & (date < as_of)
