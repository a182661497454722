"""Joins on nullable or heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillprint.functions.expressions import array, is_in, named_exprs
from tillprint.runtime.bounded import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    collect_bounded,
    materialize_lookup_table,
)
from tillprint.runtime.scratch import materialize, materialize_with_size

MAX_ROWS_PER_SALT = 1_000_000
SIEVE_ROWS, _SIEVE_WORDS = 500_000, 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def _materialize_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it with whether its row count and byte size both allow a broadcast."""
    materialized, n_bytes = materialize_with_size(df)
    return (
        materialized,
        n_bytes <= MAX_BROADCAST_BYTES and materialized.count() <= MAX_BROADCAST_ROWS,
    )


def join_low_skew(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key with few ``left`` rows per value. Broadcast ``right`` if it is small, to avoid shuffling ``left``."""
    right, can_broadcast = _materialize_join_side(right)
    return left.join(right.hint("broadcast" if can_broadcast else "merge"), key, how)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a dimension with one or a few rows per key.

    The dimension is materialized first. It is broadcast if small, and otherwise joined with :func:`salted_join`.
    """
    dimension, can_broadcast = _materialize_join_side(dimension)
    return (
        facts.join(F.broadcast(dimension), key, how)
        if can_broadcast
        else salted_join(facts, dimension, key, how)
    )


def _most_frequent_keys(facts: DataFrame, key: str, at_most: int) -> DataFrame:
    """Return up to ``at_most`` of the most frequent keys. Keys of similar frequency are included or excluded together."""
    levels = materialize(
        facts.groupBy(key).agg(*named_exprs(_level="floor(8 * log2(count(*)))"))
    )
    key_counts = dict(
        sorted(
            collect_bounded(levels.groupBy("_level").count(), "levels of keys"),
            reverse=True,
        )
    )
    top_levels = (
        level
        for level, n_keys in zip(
            key_counts, accumulate(key_counts.values()), strict=True
        )
        if n_keys <= at_most
    )
    return levels.filter(is_in("_level", top_levels)).select(key)


def split_broadcast_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> list[DataFrame]:
    """Inner-join like :func:`join_dimension` with less shuffling, given one similarly sized dimension row per key.

    If the dimension is too large to broadcast, the rows of the hottest keys are still broadcast and only the facts
    of the other keys are shuffled. Those form a second DataFrame, whose partitioning ``repartition`` restores.
    """
    dimension, n_bytes = materialize_with_size(dimension)
    n_rows = dimension.count()
    row_limit = min(MAX_BROADCAST_ROWS, n_rows * MAX_BROADCAST_BYTES // max(n_bytes, 1))
    if n_rows <= row_limit:
        return [facts.join(F.broadcast(dimension), key)]
    hot_keys = F.broadcast(_most_frequent_keys(facts, key, row_limit))
    hot_df = facts.join(F.broadcast(dimension.join(hot_keys, key, "left_semi")), key)
    shuffled_df = salted_join(
        facts.join(hot_keys, key, "left_anti"),
        dimension.join(hot_keys, key, "left_anti"),
        key,
    )
    return [hot_df, repartition(shuffled_df) if repartition else shuffled_df]


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join that salts hot keys so that no key overloads a single task.

    Each hot key gets a number of salts proportional to its row count, and only the dimension rows
    of hot keys are replicated. The salt is a hash of the whole fact row, so the facts of a key
    should be distinct.
    """
    salt_counts = facts.groupBy(key).agg(
        *named_exprs(_salts=f"ceil(count(*) / {MAX_ROWS_PER_SALT})")
    )
    hot_keys = materialize_lookup_table(salt_counts.filter("_salts > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return join_null_safe(df, hot_keys, [key], "left").selectExpr(
            *df.columns, f"{salt_expr} AS _salt"
        )

    salted_facts = add_salt(
        facts, f"pmod(xxhash64({', '.join(facts.columns)}), coalesce(_salts, 1))"
    )
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [key, "_salt"], how
    ).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches of ``keys_df`` on ``columns`` and definite non-matches.

    A Bloom filter of bounded size is built from ``keys_df`` and broadcast. The false positive rate
    grows with the number of keys; there are no false negatives.
    """
    hash_expr = f"xxhash64({', '.join(columns)})"
    block_idx = f"pmod({hash_expr}, {SIEVE_ROWS}) AS _sieve_row"
    word_idx = f"int(shiftrightunsigned({hash_expr}, 62))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (50, 56)
    )
    words = array(
        f"bit_or(if({word_idx} = {i}, {bitmask}, 0L))" for i in range(_SIEVE_WORDS)
    )
    bloom_filter = materialize(
        keys_df.selectExpr(*columns, block_idx)
        .groupBy("_sieve_row")
        .agg(*named_exprs(_words=words))
    )
    probed = df.selectExpr("*", block_idx).join(
        F.broadcast(bloom_filter), "_sieve_row", "left"
    )
    might_match = f"coalesce((_words[{word_idx}] & ({bitmask})) = ({bitmask}), false)"
    return probed.filter(might_match).select(df.columns), probed.filter(
        f"NOT {might_match}"
    ).select(df.columns)


def drop_existing_rows(
    df: DataFrame,
    n_rows: int,
    existing_df: DataFrame,
    columns: Sequence[str],
    prefilter_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` that match no existing row on all of ``columns``, using null-safe equality.

    A plain anti join would shuffle every existing row, however small ``df`` is. If ``df`` is small,
    its fingerprints are broadcast to prefilter the existing rows. Otherwise both sides are Bloom-filtered
    on the values they share in ``prefilter_cols``, a subset of ``columns`` that defaults to all of them.
    """
    column_list = ", ".join(columns)
    if n_rows <= MAX_BROADCAST_ROWS:
        fingerprint = f"xxhash64({column_list}) AS _fingerprint"
        new_fingerprints = F.broadcast(df.selectExpr(fingerprint))
        existing_df = existing_df.selectExpr(*columns, fingerprint).join(
            new_fingerprints, "_fingerprint", "left_semi"
        )
        return _anti_join_null_safe(df, existing_df, columns)
    key_expr = f"xxhash64({', '.join(prefilter_cols or columns)}) AS _key"
    new_keyed = df.selectExpr("*", key_expr)
    existing_keyed = existing_df.selectExpr("*", key_expr)
    shared_keys = materialize(
        new_keyed.select("_key")
        .distinct()
        .join(existing_keyed.select("_key").distinct(), "_key", "left_semi")
    )
    (new_candidates, unmatched_df), (existing_candidates, _) = (
        split_by_bloom_filter(side, shared_keys, ["_key"])
        for side in (new_keyed, existing_keyed)
    )
    return unmatched_df.unionByName(
        _anti_join_null_safe(new_candidates, existing_candidates, columns)
    ).drop("_key")


def _anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_key = f"struct({', '.join(columns)}) AS _identity"
    existing_keys = existing_df.selectExpr(join_key).hint("merge")
    return (
        df.selectExpr("*", join_key)
        .join(existing_keys, "_identity", "left_anti")
        .drop("_identity")
    )
