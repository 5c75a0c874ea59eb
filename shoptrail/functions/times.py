"""SQL expressions for event timestamps and calendar months, independent of the session time zone."""

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

# Date and time to the second, then " UTC", "Z", an offset such as "+05:30", or no suffix (treated as UTC).
TIME_PATTERN = rf"\A\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?: UTC|Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

_DATE_LENGTH = len("2020-01-31")
_LOCAL_LENGTH = len("2020-01-31 23:59:59")
_LENGTH_WITH_OFFSET = len("2020-01-31 23:59:59+05:30")


def is_valid_timestamp(text: str) -> str:
    """Check that the string matches ``TIME_PATTERN`` and has a valid calendar date. Null input yields null."""
    return f"({text} RLIKE r'{TIME_PATTERN}' AND try_cast({text} AS date) IS NOT NULL)"


def _has_offset(text: str) -> str:
    return f"octet_length({text}) = {_LENGTH_WITH_OFFSET}"


def utc_time(text: str) -> str:
    """Parse a valid timestamp string into a ``timestamp_ntz`` in UTC."""
    local_time = f"try_cast(left({text}, {_LOCAL_LENGTH}) AS timestamp_ntz)"
    offset = f"try_cast(substr({text}, {_LOCAL_LENGTH + 1}) AS interval hour to minute)"
    return f"IF({_has_offset(text)}, {local_time} - {offset}, {local_time})"


def utc_date(text: str) -> str:
    """Extract the date of :func:`utc_time`. Strings without an offset are cast directly, which is much faster."""
    return f"IF({_has_offset(text)}, date({utc_time(text)}), try_cast({text} AS date))"


def utc_hour(text: str) -> str:
    """Extract the hour of :func:`utc_time`, with the same fast path as :func:`utc_date`."""
    local_hour = f"try_cast(substr({text}, {_DATE_LENGTH + 2}, 2) AS int)"
    return f"IF({_has_offset(text)}, hour({utc_time(text)}), {local_hour})"


def is_weekend(dow: str = "dow") -> str:
    """Check whether the day of week (Monday = 0) is Saturday or Sunday."""
    return f"({dow} >= 5)"


def month_number(year: str = "year", month: str = "month") -> str:
    """Count months since January of year 0, so that differences are correct across year boundaries."""
    return f"({year} * 12 + {month} - 1)"


def period(month_index: str) -> str:
    """Format a :func:`month_number` as ``YYYY-MM``."""
    return (
        f"format_string('%04d-%02d', ({month_index}) DIV 12, ({month_index}) % 12 + 1)"
    )
