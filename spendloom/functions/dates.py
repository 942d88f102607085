"""Date parsing and formatting, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.text import is_full_match

_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"

# Valid (year, month, day) combinations. These allow a date to be validated with a regex alone,
# which is several times cheaper than attempting to parse it.
_VALID_DATE_PARTS = (
    (_YEAR, "0?[1-9]|1[0-2]", r"0?[1-9]|1\d|2[0-8]"),
    (_YEAR, "0?[13-9]|1[0-2]", "29|30"),
    (_YEAR, "0?[13578]|1[02]", "31"),
    (_LEAP_YEAR, "0?2", "29"),
)


def _build_date_pattern(template: str) -> str:
    patterns = (
        template.format(year=y, month=f"(?:{m})", day=f"(?:{d})")
        for y, m, d in _VALID_DATE_PARTS
    )
    return f"(?:{'|'.join(patterns)})"


_SLASH_DATE = _build_date_pattern("{month}/{day}/{year}")
_ISO_DATE = r"(?=\d{4}-\d\d-\d\d)" + _build_date_pattern("{year}-{month}-{day}")
_ISO_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SLASH_TIMESTAMP = rf"{_SLASH_DATE} (?:[01]?\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = f"{_ISO_DATE} {_ISO_TIME_OF_DAY}"


def _extract_slash_date(text: Column, day: Column | None = None) -> Column:
    """Extract an already validated `M/d/yyyy` prefix as a date, optionally overriding `day`."""
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month = F.substring_index(text, "/", 1)
    if day is None:
        day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.make_date(year, month, day)


def parse_slash_date(text: Column) -> Column:
    """Parse an `M/d/yyyy` date, returning null unless the entire string is valid."""
    return F.when(is_full_match(text, _SLASH_DATE), _extract_slash_date(text))


def parse_date(text: Column) -> Column:
    """Parse an `M/d/yyyy` or `yyyy-MM-dd` date, returning null unless the entire string is valid."""
    return parse_slash_date(text).when(
        is_full_match(text, _ISO_DATE), text.cast("date")
    )


def is_invoice_time(text: Column) -> Column:
    """Return whether the entire string is a valid `M/d/yyyy H:mm` or `yyyy-MM-dd HH:mm:ss` time."""
    return text.isNotNull() & is_full_match(
        text, f"{_SLASH_TIMESTAMP}|{_ISO_TIMESTAMP}"
    )


def parse_invoice_time(text: Column) -> Column:
    """Parse an invoice timestamp, returning null unless it passes `is_invoice_time`."""
    slash_timestamp = F.to_timestamp_ntz(text, F.lit("M/d/yyyy H:mm"))
    timestamp = F.when(is_full_match(text, _SLASH_TIMESTAMP), slash_timestamp)
    return timestamp.when(
        is_full_match(text, _ISO_TIMESTAMP), text.cast("timestamp_ntz")
    )


def parse_invoice_month(text: Column) -> Column:
    """Return the month of `parse_invoice_time` without the cost of parsing the day and time."""
    month = F.when(
        is_full_match(text, _SLASH_TIMESTAMP), _extract_slash_date(text, day=F.lit(1))
    )
    return month.when(
        is_full_match(text, _ISO_TIMESTAMP), F.substring(text, 1, 7).cast("date")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds, returning null if invalid."""
    is_valid = is_full_match(text, rf"{_ISO_DATE}T{_ISO_TIME_OF_DAY}(?:\.\d+)?")
    return F.when(is_valid, text).try_cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is how all tables represent a month."""
    return F.trunc(timestamp, "month")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    years = F.year(end_date) - F.year(start_date)
    return (years * 12 + F.month(end_date) - F.month(start_date)).cast("bigint")


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, e.g. `Jan 2025`."""
    return F.date_format(day, "MMM yyyy")


def format_version_timestamp(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as `yyyyMMdd_HHmmss`.

    Avoids `date_format`, which converts via the session time zone and shifts times in a DST gap.
    """
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " -:", "_")


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the weekday (Monday is 0), ISO week and month number, keyed by feature name."""
    return {
        "day_of_week": F.weekday(day).cast("bigint"),
        "week_of_year": F.weekofyear(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
    }


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
