"""Locale-independent SQL expressions that format numbers for display.

Values are first cast to nine decimal places to remove floating-point noise, then rounded half
to even as exact decimals. As a result, zero is never displayed with a minus sign.
"""

from __future__ import annotations

NOT_AVAILABLE = "n/a"


def to_decimal(value: str) -> str:
    return f"try_cast({value} AS decimal(38, 9))"


def _format_number(value: str, decimals: int) -> str:
    return f"format_number(bround({to_decimal(value)}, {decimals}), {decimals})"


def format_percent(fraction: str) -> str:
    return (
        f"concat(cast(bround({to_decimal(fraction)}, 2) * 100 AS decimal(38, 0)), '%')"
    )


def format_signed_percent(fraction: str) -> str:
    return f"concat(if(bround({to_decimal(fraction)}, 2) < 0, '', '+'), {format_percent(fraction)})"


def format_value(value: str, kind: str) -> str:
    """Format a value using one of the catalog's display kinds. Nulls are shown as 'n/a'."""
    formats = {
        "gbp": f"concat('£', if(abs({to_decimal(value)}) >= 100, {_format_number(value, 0)}, {_format_number(value, 2)}))",
        "pct": format_percent(value),
        "days": f"concat({_format_number(value, 0)}, ' days')",
        "int": _format_number(value, 0),
        "ratio": f"string(bround({to_decimal(value)}, 2))",
        "float": _format_number(value, 1),
    }
    if kind not in formats:
        raise ValueError(
            f"Unknown display kind {kind!r}: choose from {', '.join(formats)}"
        )
    return f"coalesce({formats[kind]}, '{NOT_AVAILABLE}')"
