"""SQL expressions for monetary amounts and market classification."""

from __future__ import annotations

from tillprint.functions.expressions import literal

HOME_COUNTRY = "United Kingdom"
HOME_MARKET = "UK"
FOREIGN_MARKET = "International"


def sum_money(amount: str) -> str:
    """Cast an amount in pounds to the exact decimal type used for totals."""
    return f"cast({amount} AS decimal(28, 3))"


def to_mills(amount: str) -> str:
    """Convert an amount to a whole number of mills (thousandths of a pound), stored as a double.

    Integer-valued doubles sum exactly, in any order, up to nine trillion pounds. Summing them is
    several times faster than summing wide decimals and, unlike integers, cannot overflow.
    """
    return f"rint(double({amount}) * 1000)"


def mills_to_pounds(amount_in_mills: str) -> str:
    return f"(({amount_in_mills}) / 1000)"


def is_home_country(country: str) -> str:
    return f"({country} <=> {literal(HOME_COUNTRY)})"


def market(country: str) -> str:
    """Map the home country to the home market, and any other country or null to the foreign market."""
    return f"if({is_home_country(country)}, {literal(HOME_MARKET)}, {literal(FOREIGN_MARKET)})"
