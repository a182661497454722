"""Weighted source mixing with hierarchical token budgets, using only built-in Spark functions.

Documents are grouped into a tree by domain, language and source. The token budget is allocated
top-down in proportion to the weights. A node's shortfall is redistributed to its siblings, and
goes to its parent's siblings only once they are all at capacity. Each leaf then samples its
documents, with a different seeded shuffle per epoch, until its budget is used up.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillprint.functions.expressions import literal, named_exprs
from tillprint.llm.corpus import WORD_PATTERN, unpack_documents, pack_documents
from tillprint.operators.joins import join_low_skew, join_dimension, join_null_safe
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.scratch import cleans_up_scratch, materialize

LEVELS = ("domain", "lang", "source")
DOCUMENTS_PER_SLICE = 128


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights, token budget and sampling settings for a data mixture."""

    #: Maps each source to its domain. Unlisted and null sources belong to ``other_domain``.
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    #: Relative weights among siblings. They need not sum to 1; a node with weight 0 is never sampled.
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    #: The default weight for unlisted and null nodes.
    other_weight: float = 1.0
    #: The total token budget. Defaults to the number of tokens in the corpus.
    total_tokens: int | None = None
    #: The maximum number of times a document may be sampled.
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        weights = [
            self.other_weight,
            *(weight for level in LEVELS for weight in self.weights(level).values()),
        ]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite and not negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A mixture needs at least one epoch, and a budget that is not negative"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        return {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]


def _map_lookup_expr(column: str, mapping: Mapping, default) -> str:
    if not mapping:
        return literal(default)
    map_expr = (
        f"map_from_arrays({literal(mapping.keys())}, {literal(mapping.values())})"
    )
    return f"coalesce(try_element_at({map_expr}, {column}), {literal(default)})"


def _count_document_tokens(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the ``leaf`` and ``n_tokens`` of each document that has at least one token."""
    df = pack_documents(documents.select("doc_id", "text", "lang", "source"))
    df = df.selectExpr(
        "doc_id", "text", "string(given.lang) AS lang", "string(given.source) AS source"
    )
    leaf_expr = f"struct({_map_lookup_expr('source', config.domains, config.other_domain)} AS domain, lang, source)"
    token_counts = materialize(
        df.select(
            "doc_id",
            *named_exprs(
                leaf=leaf_expr, n_tokens=f"regexp_count(text, {literal(WORD_PATTERN)})"
            ),
        )
    )
    return token_counts.filter("n_tokens > 0")


def _allocate_budget(nodes: DataFrame, parent_cols: list[str], level: str) -> DataFrame:
    """Split each ``parent_budget`` among siblings by ``weight``, in whole tokens and capped at ``capacity``.

    Uses water-filling: siblings saturate in ascending order of capacity / weight. For each node,
    assuming that all preceding siblings are saturated gives a candidate rate of tokens per unit
    weight for the rest. The actual rate is the maximum of these candidates.
    """
    sibling_window = f"PARTITION BY {', '.join(parent_cols)}" if parent_cols else ""
    asc_window = f"{sibling_window} ORDER BY capacity / weight, {level}"
    desc_window = f"{sibling_window} ORDER BY capacity / weight DESC, {level} DESC"
    rate = f"(parent_budget - sum(capacity) OVER ({asc_window}) + capacity) / sum(weight) OVER ({desc_window})"
    return (
        nodes.selectExpr("*", f"{rate} AS rate")
        .selectExpr(
            "*", f"least(capacity, weight * max(rate) OVER ({sibling_window})) AS share"
        )
        .selectExpr("*", f"floor(sum(share) OVER ({asc_window}) + 0.5) AS so_far")
        .selectExpr(
            *parent_cols,
            level,
            f"least(capacity, so_far - lag(so_far, 1, 0) OVER ({asc_window})) AS budget",
        )
    )


def _compute_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    weight_exprs = {
        level: f"double({_map_lookup_expr(level, config.weights(level), config.other_weight)})"
        for level in LEVELS
    }
    capacity = f"if(least({', '.join(weight_exprs.values())}) > 0, leaf_tokens * {config.max_epochs}, 0)"
    leaves = token_counts.groupBy("leaf").agg(
        *named_exprs(leaf_documents="count(*)", leaf_tokens="sum(n_tokens)")
    )
    leaves = materialize(
        leaves.selectExpr("leaf.*", "* EXCEPT (leaf)").selectExpr(
            "*", f"{capacity} AS capacity"
        )
    )
    total_tokens = config.total_tokens
    if total_tokens is None:
        (total_tokens,) = leaves.agg(
            *named_exprs(total="coalesce(sum(leaf_tokens), 0)")
        ).first()
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols = list(LEVELS[:depth])
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(*parent_cols, level)
            .agg(*named_exprs(capacity="sum(capacity)"))
        )
        nodes = nodes.selectExpr("*", f"{weight_exprs[level]} AS weight")
        if budgets is None:
            nodes = nodes.selectExpr("*", f"{total_tokens}L AS parent_budget")
        else:
            nodes = join_null_safe(
                nodes, budgets.withColumnRenamed("budget", "parent_budget"), parent_cols
            )
        budgets = _allocate_budget(nodes, parent_cols, level)
    return join_null_safe(leaves, budgets, LEVELS, "left").fillna(0, ["budget"])


@cleans_up_scratch
def compute_leaf_budgets(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``leaf_documents``, ``leaf_tokens``, ``capacity`` and ``budget`` per ``domain``, ``lang`` and ``source``.

    The budgets sum to the configured total, or to the total capacity if that is smaller.
    """
    return _compute_leaf_budgets(_count_document_tokens(documents, config), config)


@cleans_up_scratch
def plan_mixture(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampling plan, with one row per sampled document and epoch.

    The output columns are ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch``, ``n_tokens``,
    ``token_offset`` and ``budget``. Tokens are words, and the offset is the document's start in
    its leaf's token stream. Documents are never truncated: each leaf takes the prefix of its stream
    that is closest to its budget, preferring the longer one in a tie. Texts without words are never
    sampled. A null language or source is treated as a regular node. See
    :mod:`~tillprint.llm.corpus` for how duplicate rows and extra columns are handled.

    Each epoch is bucketed into slices by a seeded random value, and slices are grouped into bands.
    Offsets are prefix sums computed at each of the three levels, so no task sorts an entire leaf.
    """
    token_counts = _count_document_tokens(documents, config)
    budgets = _compute_leaf_budgets(token_counts, config).filter("budget > 0")
    budgets = budgets.selectExpr(
        f"struct({', '.join(LEVELS)}) AS leaf",
        "leaf_tokens",
        "budget",
        f"ceil(leaf_documents / {DOCUMENTS_PER_SLICE}) AS n_slices",
    )
    band_expr = "floor(draw) div ceil(sqrt(n_slices))"
    epoch_documents = (
        join_dimension(token_counts, budgets, "leaf")
        .selectExpr(
            "*", "explode(sequence(0, int((budget - 1) div leaf_tokens))) AS epoch"
        )
        .selectExpr(
            "*", f"{uniform_expr(config.seed, 'epoch', 'doc_id')} * n_slices AS draw"
        )
        .selectExpr(
            "*", f"struct(leaf, epoch, {band_expr} AS band, floor(draw) AS no) AS slice"
        )
    )
    slices = materialize(
        epoch_documents.groupBy("slice")
        .agg(*named_exprs(n_tokens="sum(n_tokens)"))
        .select("*", "slice.*")
    )
    bands = slices.groupBy("leaf", "epoch", "band").agg(
        *named_exprs(n_tokens="sum(n_tokens)")
    )

    def prefix_sum_expr(order_by: str, *partition_by: str) -> str:
        return f"sum(n_tokens) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) - n_tokens"

    bands = bands.selectExpr(
        "leaf",
        "epoch",
        "band",
        f"{prefix_sum_expr('band', 'leaf', 'epoch')} AS band_offset",
    )
    slice_offsets = slices.join(bands, ["leaf", "epoch", "band"]).selectExpr(
        "slice",
        f"band_offset + {prefix_sum_expr('no', 'leaf', 'epoch', 'band')} AS slice_offset",
    )
    offset_expr = f"epoch * leaf_tokens + slice_offset + {prefix_sum_expr('draw, doc_id', 'slice')}"
    return (
        epoch_documents.join(slice_offsets, "slice")
        .selectExpr(
            "doc_id",
            "leaf.*",
            "epoch",
            "bigint(n_tokens) AS n_tokens",
            f"{offset_expr} AS token_offset",
            "budget",
        )
        .filter("2 * token_offset + n_tokens <= 2 * budget")
    )


@cleans_up_scratch
def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the documents sampled by :func:`plan_mixture`, one row per use, with all their columns and ``epoch``."""
    plan = plan_mixture(documents, config).select("doc_id", "epoch")
    return unpack_documents(
        join_low_skew(pack_documents(documents), plan, "doc_id"), epoch="epoch"
    )
