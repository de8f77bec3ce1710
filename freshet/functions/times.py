"""Date and time expressions. All values are UTC, regardless of the session time zone."""

from freshet.functions.expressions import literal
from freshet.settings import STUDY_END, STUDY_START

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

# An ISO date with an optional time at second to microsecond precision. A plain cast would also
# accept padding, zone offsets and partial dates such as "2019".
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+)?+\z"


def _parse_iso(text: str, data_type: str) -> str:
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} AS {data_type}), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO date or datetime string as a timestamp; null for any other input."""
    return _parse_iso(text, "TIMESTAMP_NTZ")


def parse_date(text: str) -> str:
    """Parse an ISO date or datetime string as a date; null for any other input."""
    return _parse_iso(text, "DATE")


def millis_to_date(millis: str) -> str:
    """Convert epoch milliseconds to a date."""
    return f"date_from_unix_date(CAST(floor({millis} / {MILLIS_PER_DAY}) AS INT))"


def millis_to_week_start(millis: str) -> str:
    """Convert epoch milliseconds to the date of the Monday that starts the week."""
    return f"trunc({millis_to_date(millis)}, 'week')"


def elapsed_days(start: str, end: str) -> str:
    """Return the 24-hour days between timestamps, floored: 26 hours is 1 and -1 hour is -1."""
    return f"CAST(floor(CAST({end} - {start} AS DECIMAL(18, 6)) / 86400D) AS INT)"


def truncate_to_second(timestamp: str) -> str:
    """Drop the fractional seconds from a timestamp."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def in_study_period(day: str) -> str:
    """Check whether a date falls within the study period."""
    return f"({day} BETWEEN {literal(STUDY_START)} AND {literal(STUDY_END)})"
