"""SQL expressions for vector arithmetic on arrays of doubles.

These use higher-order functions to loop over the elements. Unrolling a few dozen features would
generate a method too large for the JVM to JIT-compile, so it would always run interpreted.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillprint.functions.expressions import array, quote_identifier


def feature_vector(columns: Iterable[str]) -> str:
    """Combine the given columns into an array of doubles, preserving nulls."""
    return f"cast({array(f'double({quote_identifier(column)})' for column in columns)} AS array<double>)"


def vector_sum(vector: str, start: str = "0D") -> str:
    return f"aggregate({vector}, {start}, (so_far, term) -> so_far + term)"


def products(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a * b)"


def vector_subtract(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a - b)"


def squared_distance(left: str, right: str) -> str:
    return vector_sum(f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))")
