"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from tillprint.functions.expressions import literal

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def iso_weekday(date: str) -> str:
    return f"(weekday({date}) + 1)"


def day_name(iso_dow: str) -> str:
    return f"element_at({literal(DAY_NAMES)}, {iso_dow})"


def week_start(date: str) -> str:
    return f"trunc({date}, 'week')"


def month_start(date: str) -> str:
    return f"trunc({date}, 'month')"


def year_month(date: str) -> str:
    return f"left(string({date}), 7)"


def month_diff(end_date: str, start_date: str) -> str:
    """Return the SQL for the number of month boundaries between two dates."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"
