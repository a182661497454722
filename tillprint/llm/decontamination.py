"""Detection of benchmark items in a corpus, including copies with altered numbers, units or names.

Items and documents are converted to :mod:`~tillprint.llm.templates`, whose windows are joined by hash.
Windows that match at the same offset form an alignment, which is accepted if its slots are consistent:
values repeated in the item are also repeated in the document, and distinct names remain distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillprint.functions.expressions import named_exprs
from tillprint.llm.corpus import select_texts, exclude_documents
from tillprint.llm.counting import Batches
from tillprint.llm.templates import NAME, NUMBER, Templates
from tillprint.llm.tokens import to_byte_strings, iter_text_blocks
from tillprint.operators.blocks import matrix_to_arrow
from tillprint.operators.joins import join_dimension
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

_WINDOW_SCHEMA = """doc_id bigint, n_tokens int, place int, start int, end int, key bigint,
    template array<bigint>, values array<bigint>"""

# A fixed-size Bloom filter drops non-matching windows within each task. It has no false negatives.
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item."""

    #: Window size in tokens. A shorter item forms a single window of its own length.
    window: int = 8
    #: Minimum number of item tokens that consistent alignments must cover. Shorter items must be fully covered.
    min_covered: int = 13
    #: Minimum fraction of an alignment's repeated slots that must agree.
    min_consistency: float = 0.5
    #: Items with fewer tokens, such as "True", are indistinguishable from ordinary text and never match.
    min_item_tokens: int = 5


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << (keys >> 58)) | (np.uint64(1) << ((keys >> 52) & 63))


def _broadcast_bloom_filter(windows: DataFrame) -> Broadcast:
    bits = "(1L << int(key >>> 58)) | (1L << int((key >>> 52) & 63))"
    nonzero_words = (
        windows.groupBy(*named_exprs(word=f"key & {_BLOOM_FILTER_WORDS - 1}"))
        .agg(*named_exprs(bits=f"bit_or({bits})"))
        .toArrow()
    )
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _generate_windows(
    batches: Batches, widths: Sequence[int], key_filter: Broadcast | None = None
) -> Batches:
    """Yield the windows that pass ``key_filter`` or, without a filter, the widest windows that fit each text."""
    for block in iter_text_blocks(batches):
        templates = Templates.of(to_byte_strings(block["text"]))
        tokens = templates.tokens
        for width, template, start_idx, keys in templates.windows(widths):
            if key_filter:
                bits = _bloom_filter_bits(keys)
                is_selected = (
                    key_filter.value[keys.view(np.int64) & (_BLOOM_FILTER_WORDS - 1)]
                    & bits
                    == bits
                )
            else:
                is_selected = (
                    np.repeat(
                        np.minimum(tokens.counts(), max(widths)), tokens.counts()
                    )[start_idx]
                    == width
                )
            if not len(start_idx := start_idx[is_selected]):
                continue
            text_idx = np.searchsorted(tokens.bounds, start_idx, "right") - 1
            text_offsets = tokens.tape.text_starts[text_idx]
            token_idx = start_idx[:, None] + np.arange(width)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].to_numpy()[text_idx],
                    "n_tokens": tokens.counts()[text_idx].astype(np.int32),
                    "place": (start_idx - tokens.bounds[text_idx]).astype(np.int32),
                    "start": (tokens.starts[start_idx] - text_offsets).astype(np.int32),
                    "end": (tokens.ends[start_idx + width - 1] - text_offsets).astype(
                        np.int32
                    ),
                    "key": keys[is_selected].view(np.int64),
                    "template": matrix_to_arrow(template.view(np.int64)[token_idx]),
                    "values": matrix_to_arrow(
                        templates.values.view(np.int64)[token_idx]
                    ),
                }
            )


def _align_tokens(
    texts: DataFrame, item_texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matched item token, document, ``wording`` (the item text's hash) and ``offset``."""
    all_widths = range(min(config.min_item_tokens, config.window), config.window + 1)
    item_windows = materialize(
        item_texts.mapInArrow(
            partial(_generate_windows, widths=all_widths), _WINDOW_SCHEMA
        )
    )
    (item_stats,) = item_windows.agg(
        *named_exprs(widths="collect_set(size(template))")
    ).collect()
    generate_candidates = partial(
        _generate_windows,
        widths=item_stats.widths,
        key_filter=_broadcast_bloom_filter(item_windows),
    )
    doc_windows = materialize(
        texts.mapInArrow(generate_candidates, _WINDOW_SCHEMA).drop("n_tokens")
    )
    item_windows = item_windows.selectExpr(
        "key",
        "doc_id AS wording",
        "n_tokens",
        "place AS item_place",
        "template AS item_template",
        "values AS item_values",
    )
    return (
        join_dimension(doc_windows, item_windows, "key")
        .filter("template = item_template")
        .selectExpr("*", "posexplode(template) AS (step, symbol)")
        .groupBy(
            "doc_id",
            "wording",
            "n_tokens",
            *named_exprs(offset="place - item_place", token="item_place + step"),
        )
        .agg(
            *named_exprs(
                slot=f"max(if(symbol BETWEEN {NUMBER} AND {NAME}, symbol, NULL))"
            ),
            *named_exprs(
                value="min(values[step])",
                item_value="min(item_values[step])",
                start="min(start)",
                end="max(end)",
            ),
        )
    )


def _aggregate_alignments(tokens: DataFrame) -> DataFrame:
    """Aggregate to one row per document, ``wording`` and ``offset``. Row size is bounded by the item's token count.

    Each slot that repeats an item value or a name in the document counts as a check, which fails if it
    introduces a new (item value, document value) pair. ``consistency`` is the fraction of checks that pass.
    """

    def count_distinct(columns: str, condition: str) -> str:
        return f"size(collect_set(struct({columns})) FILTER (WHERE {condition}))"

    is_slot = "slot IS NOT NULL"
    is_name = f"slot = {NAME}"
    n_values = (
        f"{count_distinct('item_value', is_slot)} + {count_distinct('value', is_name)}"
    )
    n_pairs = f"{count_distinct('item_value, value', is_slot)} + {count_distinct('item_value, value', is_name)}"
    n_checks = f"count_if({is_slot}) + count_if({is_name}) - ({n_values})"
    return tokens.groupBy("doc_id", "wording", "n_tokens", "offset").agg(
        *named_exprs(
            covered="collect_list(token)",
            changed="collect_list(token) FILTER (WHERE value <> item_value)",
            start="min(start)",
            end="max(end)",
            consistency=f"1 - ({n_pairs} - ({n_values})) / greatest({n_checks}, 1)",
        )
    )


@cleans_up_scratch
def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) that it contains.

    Besides ``doc_id`` and ``item_id``, each row has the item's ``n_tokens``, how many of them matched
    (``n_covered``) and had different values (``n_changed``), and the code point range from ``start``
    to ``end`` (exclusive) that spans all matches. Items with identical texts are each reported,
    duplicate rows are reported once, and a null ``item_id`` is preserved. Null and empty texts never
    match, on either side. See :mod:`~tillprint.llm.corpus` for duplicate documents and extra columns.
    """
    items = benchmark.selectExpr("item_id", "string(text) AS text").filter(
        "text IS NOT NULL"
    )
    items = items.selectExpr("*", "xxhash64(text) AS wording")
    item_texts = items.selectExpr("wording AS doc_id", "text").distinct()
    alignments = _aggregate_alignments(
        _align_tokens(select_texts(documents), item_texts, config)
    )
    leaks = (
        alignments.filter(f"consistency >= {config.min_consistency}")
        .selectExpr("*", "explode(covered) AS token")
        .groupBy("doc_id", "wording", "n_tokens")
        .agg(
            *named_exprs(
                n_covered="size(collect_set(token))",
                n_changed="size(collect_set(token) FILTER (WHERE array_contains(changed, token)))",
                start="min(start)",
                end="max(end)",
            )
        )
        .filter(f"n_covered >= least(n_tokens, {config.min_covered})")
    )
    item_leaks = join_dimension(
        materialize(leaks), items.select("wording", "item_id").distinct(), "wording"
    )
    return item_leaks.select(
        "doc_id", "item_id", "n_tokens", "n_covered", "n_changed", "start", "end"
    )


@cleans_up_scratch
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_benchmark_leaks`, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_leaks(documents, benchmark, config)
    )


register_pickle_by_value(__name__)
