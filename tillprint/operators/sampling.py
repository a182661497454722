"""Repeatable pseudo-random draws that depend on nothing but a row's key and a seed."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.runtime.parallel import register_pickle_by_value

_Z_SCORE = 4


def uniform_expr(seed: int, *keys: str) -> str:
    """A number in [0, 1) that a retried task, or a later run, draws again unchanged."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) / {2**53}D)"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def derive_seed(*numbers: int) -> int:
    """A 64-bit seed of its own for each combination of a seed and further numbers."""
    return int(np.random.SeedSequence(numbers).generate_state(1, np.uint64)[0])


def draw_uniforms(seeds: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Inside a task: a number between 0 and 1 for each :func:`derived_seed` and integer key."""
    return (
        (splitmix64(keys.astype(np.uint64) + np.uint64(seeds)) >> 12).view(np.int64)
        + 0.5
    ) / 2**52


def required_sample_size(error: float, spread: float = 0.5) -> int:
    """The size of a sample whose mean misses by more than ``error`` only once in 15,000 times.

    ``spread`` bounds the standard deviation of the values; the default holds for any share.
    """
    return math.ceil((_Z_SCORE * spread / error) ** 2)


def draw_sample(
    rows: DataFrame, key: str, rate: str, expected: int, seed: int
) -> pa.RecordBatch:
    """Fetch each row with probability ``rate``, for a sample of about ``expected`` rows at most.

    The rate is an expression, so it may differ between strata.
    """
    limit = 2 * expected + 100
    sample = (
        rows.filter(f"{uniform_expr(seed, key)} < {rate}").limit(limit + 1).toArrow()
    )
    if sample.num_rows > limit:
        raise ValueError(
            f"A sample of about {expected:,} rows came to more than {limit:,}"
        )
    ordered = sample.sort_by(key)
    return pa.record_batch(
        [column.combine_chunks() for column in ordered.columns], ordered.schema
    )


register_pickle_by_value(__name__)
