"""Distributed row numbers, running totals and ranks for groups too large for a single task.

A standard window function sorts each group in one task. These operators instead range-partition
the data into evenly sized partitions, process each one independently, and add the totals of the
preceding partitions as an offset. The partitioned data is materialized before reuse so that a
retried task sees the same partition boundaries as the first attempt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillprint.functions.expressions import named_exprs
from tillprint.operators.joins import join_null_safe
from tillprint.operators.reshape import union_all
from tillprint.runtime.bounded import broadcast_if_small, materialize_lookup_table
from tillprint.runtime.scratch import materialize, materialize_with_metrics

MAX_ROWS_PER_BAND = 1_000_000
# Logarithmic bin index, non-decreasing in the value, with 128 bins per factor of e.
_LOG_BIN_EXPR = "if(value = 0, 0L, if(value < 0, -1, 1) * floor((ln(least(abs(value), 1e308D)) + 746) * 128)) AS _band"


def parse_sort_keys(keys: Sequence[str]) -> list[Column]:
    """Parse column names, each with an optional ``DESC`` suffix, into sort expressions."""
    return [
        (
            F.expr(key.removesuffix(" DESC")).desc()
            if key.endswith(" DESC")
            else F.expr(key)
        )
        for key in keys
    ]


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _partition_offset_exprs(group_cols: Sequence[str], amount: str) -> tuple[str, str]:
    """Return SQL for the sum of ``amount`` over preceding partitions and over all partitions.

    The expressions expect one row per group and partition.
    """
    preceding_frame = "ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        f"coalesce(sum({amount}) OVER ({_partition_by_clause(group_cols)} {preceding_frame}), 0)",
        f"sum({amount}) OVER ({_partition_by_clause(group_cols)})",
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``n_rows``, the group size.

    ``order`` should end in a unique key, which also prevents partition skew when many rows tie.
    """
    sort_keys = parse_sort_keys([*group_cols, *order])
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    offset_expr, total_expr = _partition_offset_exprs(group_cols, "_size")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*named_exprs(_size="count(*)", _first_id="min(_id)"))
        .selectExpr(
            *group_cols,
            "_slice",
            f"{offset_expr} + 1 - _first_id AS _offset",
            f"{total_expr} AS n_rows",
        )
    )
    joined_df = join_null_safe(
        partitioned_df, materialize_lookup_table(offsets_df), [*group_cols, "_slice"]
    )
    return joined_df.selectExpr(*df.columns, "_id + _offset AS row_no", "n_rows")


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    amount_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add three per-group sums for each of ``amount_cols``, which must be non-null.

    ``<amount>_running`` is the cumulative sum through the current row and its ties,
    ``<amount>_tied`` sums only the tied rows, and ``<amount>_total`` sums the whole group. Tied
    rows land in the same partition, so pre-aggregate heavily tied data to avoid skew.
    """
    return _add_cumulative_sums(
        _range_partition(df, [*group_cols, *order]), order, amount_cols, group_cols
    )


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*parse_sort_keys(keys)).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )


def _add_cumulative_sums(
    partitioned_df: DataFrame,
    order: Sequence[str],
    amount_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    partition_window = (
        f"{_partition_by_clause([*group_cols, '_slice'])} ORDER BY {', '.join(order)}"
    )
    local_exprs = []
    offset_exprs = []
    output_exprs = []
    for amount in amount_cols:
        offset_expr, total_expr = _partition_offset_exprs(group_cols, amount)
        offset_exprs += [
            f"{offset_expr} AS _{amount}_earlier",
            f"{total_expr} AS {amount}_total",
        ]
        local_exprs += [
            f"sum({amount}) OVER ({partition_window}) AS _{amount}_local",
            f"sum({amount}) OVER ({partition_window} RANGE CURRENT ROW) AS {amount}_tied",
        ]
        output_exprs += [
            f"_{amount}_earlier + _{amount}_local AS {amount}_running",
            f"{amount}_tied",
            f"{amount}_total",
        ]
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*named_exprs(**{amount: f"sum({amount})" for amount in amount_cols}))
        .selectExpr(*group_cols, "_slice", *offset_exprs)
    )
    joined_df = join_null_safe(
        partitioned_df.selectExpr("*", *local_exprs),
        materialize_lookup_table(offsets_df),
        [*group_cols, "_slice"],
    )
    return joined_df.selectExpr(
        *(name for name in partitioned_df.columns if name != "_slice"), *output_exprs
    )


def with_rank_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: str,
    populations: Mapping[str, str] | None = None,
    **output_exprs: str,
) -> DataFrame:
    """Add rank statistics for ``value`` within each group, dropping rows where it is null.

    ``output_exprs`` are SQL expressions over three counts: ``peers_below`` (rows with a smaller
    value), ``peers_tied`` (rows with an equal value) and ``peers_total`` (all rows). ``populations``
    replaces the default "peers" prefix with named row predicates, each with its own counts.

    Rows are first counted per value bin. If all values in a bin are equal, those counts determine
    the ranks and its rows need no shuffle. Other rows are shuffled once and ranked within their bin.
    """
    populations, bin_keys = populations or {"peers": "true"}, [*group_cols, "_band"]
    preceding_bins_window = f"{_partition_by_clause(group_cols)} ORDER BY _band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bin_window = f"{_partition_by_clause(bin_keys)} ORDER BY value"

    def expand_per_population(*templates: str) -> list[Column]:
        count_exprs = {
            name: f"count_if({condition})" for name, condition in populations.items()
        }
        return [
            F.expr(template.format(name=name, count=count))
            for name, count in count_exprs.items()
            for template in templates
        ]

    binned_df = df.filter("value IS NOT NULL").selectExpr("*", _LOG_BIN_EXPR)
    offset_template = f"coalesce(sum(_{{name}}_banded) OVER ({preceding_bins_window}), 0) AS _{{name}}_earlier"
    bins_df, bin_metrics = materialize_with_metrics(
        binned_df.groupBy(*bin_keys)
        .agg(
            *named_exprs(_unsettled="if(min(value) < max(value), count(*), 0)"),
            *expand_per_population("{count} AS _{name}_banded"),
        )
        .select(
            "*",
            *expand_per_population(
                offset_template,
                f"sum(_{{name}}_banded) OVER ({_partition_by_clause(group_cols)}) AS {{name}}_total",
            ),
        ),
        n="count(*)",
        largest="coalesce(max(_unsettled), 0)",
    )

    def filter_by_bin(condition: str) -> DataFrame:
        return binned_df.join(
            broadcast_if_small(bins_df.filter(condition), bin_metrics.n),
            bin_keys,
            "left_semi",
        )

    local_count_cols = expand_per_population(
        f"{{count}} OVER ({bin_window}) AS _{{name}}_running",
        f"{{count}} OVER ({bin_window} RANGE CURRENT ROW) AS _{{name}}_tied",
    )
    subset_dfs = [
        filter_by_bin("_unsettled = 0"),
        filter_by_bin(f"_unsettled BETWEEN 1 AND {MAX_ROWS_PER_BAND}").select(
            "*", *local_count_cols
        ),
    ]
    if bin_metrics.largest > MAX_ROWS_PER_BAND:
        subset_dfs.append(
            _count_ranks_in_large_groups(
                filter_by_bin(f"_unsettled > {MAX_ROWS_PER_BAND}"),
                bin_keys,
                row_key,
                populations,
            )
        )
    rank_count_cols = expand_per_population(
        "_{name}_earlier + coalesce(_{name}_running - _{name}_tied, 0) AS {name}_below",
        "coalesce(_{name}_tied, _{name}_banded) AS {name}_tied",
    )
    ranked_df = (
        union_all(subset_dfs)
        .join(broadcast_if_small(bins_df, bin_metrics.n), bin_keys)
        .select("*", *rank_count_cols)
    )
    return ranked_df.select(
        *dict.fromkeys([*group_cols, "value", *df.columns]),
        *named_exprs(**output_exprs),
    )


def _count_ranks_in_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: str,
    populations: Mapping[str, str],
) -> DataFrame:
    """Add cumulative and tied counts per population for groups too large for a single task.

    The counts are joined back on a key salted with a hash of ``row_key``, so that a heavily
    skewed value is still spread across many tasks.
    """
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    join_keys = [*group_cols, "value", "_salt"]
    salted_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({row_key}), {num_salts})) AS _salt"
    )
    count_cols = named_exprs(
        **{name: f"count_if({condition})" for name, condition in populations.items()}
    )
    counts_df = _range_partition(
        salted_df.groupBy(*join_keys).agg(*count_cols), [*group_cols, "value"]
    )
    output_exprs = (
        f"{name}_{suffix} AS _{name}_{suffix}"
        for name in populations
        for suffix in ("running", "tied")
    )
    rank_counts_df = _add_cumulative_sums(
        counts_df, ["value"], list(populations), group_cols
    ).selectExpr(*join_keys, *output_exprs)
    return salted_df.join(
        broadcast_if_small(rank_counts_df, counts_df.count()), join_keys
    ).drop("_salt")


def percent_rank(population: str = "peers") -> str:
    """Return SQL for the fraction of other rows with a smaller value, for :func:`with_rank_statistics`."""
    return f"({population}_below / greatest({population}_total - 1, 1))"


def centred_rank(population: str = "peers") -> str:
    """Return SQL for the tie-averaged rank minus the mean rank, for :func:`with_rank_statistics`."""
    return f"({population}_below + ({population}_tied - {population}_total) / 2)"


def ntile(num_buckets: int) -> str:
    """Return SQL for the NTILE bucket, using the output of :func:`with_row_numbers`.

    Bucket sizes differ by at most one, with the larger buckets first.
    """
    bucket_size = f"(n_rows div {num_buckets})"
    rows_in_larger_buckets = f"(n_rows % {num_buckets}) * ({bucket_size} + 1)"
    return f"""int(if(row_no <= {rows_in_larger_buckets},
                      1 + (row_no - 1) div ({bucket_size} + 1),
                      {num_buckets} - (n_rows - row_no) div greatest({bucket_size}, 1)))"""


def decile() -> str:
    """Return SQL for the decile of a row's relative position, using the output of :func:`with_row_numbers`."""
    return (
        "int(greatest(1, (10 * (row_no - 1) + n_rows - 2) div greatest(n_rows - 1, 1)))"
    )
