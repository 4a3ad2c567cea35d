"""Date and time expressions, all independent of the session and system time zones."""

from collections.abc import Sequence

from barflow.functions.literals import is_in

# Date formats used by news providers, keyed by the regex that matches them in lowercased text.
_ABSOLUTE_DATE_FORMATS = {
    r"\A\d{4}-\d\d-\d\d\z": "yyyy-MM-dd",
    r"\A[a-z]{3} \d\d?, \d{4}\z": "MMM d, yyyy",
    r"\A\d\d? [a-z]{3} \d{4}\z": "d MMM yyyy",
}
_RELATIVE_DATE_PATTERN = r"\A0*\d{1,10} (minute|hour|day|week|month|year)s? ago\z"
# Maximum number of each unit in one year.
_UNITS_PER_YEAR = {
    "minute": 527_040,
    "hour": 8_784,
    "day": 366,
    "week": 53,
    "month": 12,
    "year": 1,
}
_MAX_YEAR = 9999
# The first second of year 1 and the last second of year 9999.
_UNIX_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_news_date(text: str, fetched_at: str) -> str:
    """Parse trimmed, lowercased ``text`` as a date, returning null if it is malformed or invalid.

    Accepts ``2026-06-03``, ``jun 3, 2026``, ``3 jun 2026`` and ``2 days ago``. Relative dates are
    subtracted from ``fetched_at``, using calendar months and years.
    """
    absolute_cases = " ".join(
        f"when {text} rlike r'{pattern}' then try_to_date({text}, '{date_format}')"
        for pattern, date_format in _ABSOLUTE_DATE_FORMATS.items()
    )
    amount = f"try_cast(substring_index({text}, ' ', 1) as bigint)"
    relative_cases = " ".join(
        f"when contains({text}, '{unit}') and {amount} < {per_year * _MAX_YEAR} "
        f"then date(timestampadd({unit}, -{amount}, {fetched_at}))"
        for unit, per_year in _UNITS_PER_YEAR.items()
    )
    parsed_date = f"case when {text} rlike r'{_RELATIVE_DATE_PATTERN}' then case {relative_cases} end {absolute_cases} end"
    return f"get(filter(array({parsed_date}), day -> year(day) between 1 and {_MAX_YEAR}), 0)"


def to_exchange_date(utc_time: str, zone: str, known_zones: Sequence[str]) -> str:
    """Convert a UTC timestamp to the local date in ``zone``. Null and unknown zones default to UTC."""
    return f"date(convert_timezone('UTC', if({is_in(zone, known_zones)}, {zone}, 'UTC'), {utc_time}))"


def from_unix_seconds(seconds: str) -> str:
    """Convert Unix seconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    min_seconds, max_seconds = _UNIX_SECONDS_RANGE
    valid_seconds = (
        f"if({seconds} between {min_seconds} and {max_seconds}, {seconds}, null)"
    )
    return f"timestampadd(second, {valid_seconds}, timestamp_ntz'1970-01-01 00:00:00')"


def midnight_unix_seconds(day: str) -> str:
    return f"unix_date({day}) * 86400L"


def format_compact_date(day: str) -> str:
    """Format a date as ``yyyyMMdd``."""
    return f"replace(string({day}), '-', '')"


def parse_compact_day(text: str) -> str:
    iso_date = rf"regexp_replace({text}, r'(....)(..)(..)', '$1-$2-$3')"
    return (
        rf"if({text} rlike r'\A(?!0000)\d{{8}}\z', try_cast({iso_date} as date), null)"
    )


def period_label(start_date: str, end_date: str) -> str:
    """Format a date range as ``yyyyMMdd_yyyyMMdd``."""
    return f"concat({format_compact_date(start_date)}, '_', {format_compact_date(end_date)})"


def subtract_years(day: str, years: int) -> str:
    """Subtract calendar years from a date. 29 February becomes 28 February in non-leap years."""
    return f"add_months({day}, {-12 * years})"


def date_sequence(start_date: str, end_date: str) -> str:
    """Return an array of all dates in an inclusive range, or null if the range is empty."""
    return f"if({start_date} <= {end_date}, sequence({start_date}, {end_date}), null)"
