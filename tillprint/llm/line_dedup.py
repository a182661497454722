"""Line-level deduplication using an exact set-similarity join.

A line's tokens are its distinct words after ASCII lowercasing. A line is a duplicate if its
Jaccard similarity to an earlier line, ordered by ``doc_id`` and line number, meets a threshold.

1. Count token frequencies over the corpus and sort each line's tokens rarest first.
2. Group lines with identical token sets. Only the first of each group goes on to the join.
3. Generate candidate pairs from lines that share a prefix key (see :mod:`~tillprint.llm.prefixes`)
   and pass the length and positional filters, then verify them on their full token sets.

Tokens are identified by 64-bit hashes, and token sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.functions.expressions import literal, named_exprs
from tillprint.llm.corpus import (
    WORD_PATTERN,
    unpack_documents,
    select_texts,
    pack_documents,
)
from tillprint.llm.counting import Batches, count_slots, shared_postings
from tillprint.llm.prefixes import (
    SKETCH_COLUMNS,
    meets_jaccard_threshold,
    compute_line_signatures,
    frequency_slots,
    tokenize_lines,
    generate_rare_key_pairs,
    build_prefix_postings,
    build_token_sets,
)
from tillprint.llm.tokens import to_byte_strings, iter_text_blocks
from tillprint.operators.joins import join_low_skew, join_dimension, salted_join
from tillprint.operators.reshape import union_all
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.bounded import materialize_lookup_table
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, keep_only, materialize

THRESHOLD = 0.8
FREQUENCY_BITS = 20

_INITIAL_ROUND_SIZE = 16
_ROUND_GROWTH_FACTOR = 32
_TILE_LINES = 128
_LINE_ID_EXPR = "struct(doc_id, line_no) AS line"


def _compute_line_signatures(
    texts: DataFrame, threshold: Fraction, frequency_bits: int
) -> DataFrame:
    """Compute each line's token set size, digest, outline and prefix.

    Hash collisions in the frequency table only inflate counts. Any consistent token order gives
    the same matches.
    """
    counts = count_slots(
        texts.select("text"),
        lambda block: (
            frequency_slots(
                tokenize_lines(to_byte_strings(block["text"])).hashes(), frequency_bits
            ),
            1,
        ),
        1 << frequency_bits,
    )
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        (4 * np.log2(counts + 1)).astype(np.uint8)
    )

    def compute_signatures(batches: Batches) -> Batches:
        return (
            compute_line_signatures(block, log_frequencies.value, threshold)
            for block in iter_text_blocks(batches)
        )

    schema = """doc_id bigint, line_no int, size int, digest_high bigint, digest_low bigint,
        outline bigint, prefix binary"""
    return texts.mapInArrow(compute_signatures, schema).selectExpr(
        _LINE_ID_EXPR,
        "struct(digest_high, digest_low) AS digest",
        "size",
        "outline",
        "prefix",
    )


def _generate_candidates(
    signatures: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs for rare prefix keys and the postings for frequent ones."""

    def generate_postings(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, "prefix"):
            yield from build_prefix_postings(block, threshold)

    (totals,) = signatures.agg(*named_exprs(tokens="coalesce(sum(size), 0)")).collect()
    schema = (
        "key bigint, doc_id bigint, line_no int, size int, outline bigint, reach int"
    )
    pairs_and_postings = materialize(
        shared_postings(
            signatures.select("line.*", "size", "outline", "prefix"),
            ["doc_id", "line_no"],
            generate_postings,
            schema,
            expected=int(max(3 * (1 - threshold), 0.1) * totals.tokens),
            refine=partial(generate_rare_key_pairs, threshold=threshold),
            refined_schema=f"{schema}, match_doc_id bigint, match_line_no int",
        )
    )
    earlier_expr = "struct(match_doc_id AS doc_id, match_line_no AS line_no) AS earlier"
    return (
        pairs_and_postings.filter("match_doc_id IS NOT NULL").selectExpr(
            _LINE_ID_EXPR, earlier_expr
        ),
        pairs_and_postings.filter("match_doc_id IS NULL").selectExpr(
            "key", _LINE_ID_EXPR, "size", "reach"
        ),
    )


@cleans_up_scratch
def _materialize_token_sets(texts: DataFrame, lines: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Batches:
        return map(build_token_sets, iter_text_blocks(batches))

    line_numbers = lines.groupBy("line.doc_id").agg(
        *named_exprs(numbers="collect_set(line.line_no)")
    )
    schema = ", ".join(
        [
            "doc_id bigint, line_no int, tokens binary",
            *(f"{name} bigint" for name in SKETCH_COLUMNS),
        ]
    )
    token_sets = join_low_skew(texts, line_numbers, "doc_id").mapInArrow(
        tokenize_batches, schema
    )
    return materialize(token_sets.selectExpr(_LINE_ID_EXPR, "tokens", *SKETCH_COLUMNS))


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, turn_range: range, threshold: Fraction
) -> DataFrame:
    """Pair each probe ``line`` with the ``earlier`` postings in ``turn_range`` that pass all filters.

    The join for each key is split into tiles of bounded size. The sketch filter prunes most
    non-matching pairs within each tile.
    """
    salt_counts = probes.groupBy("key").agg(
        *named_exprs(n_lanes=f"ceil(count(*) / {_TILE_LINES})")
    )
    salt_counts = materialize_lookup_table(salt_counts.filter("n_lanes > 1"))
    block_ids = f"sequence({turn_range.start // _TILE_LINES}L, (least(n_lines, {turn_range.stop}) - 1) div {_TILE_LINES})"
    tiled_probes = probes.join(salt_counts, "key", "left").selectExpr(
        "*",
        "pmod(xxhash64(line), coalesce(n_lanes, 1)) AS lane",
        f"explode({block_ids}) AS block",
    )
    round_postings = postings.filter(
        f"turn >= {turn_range.start} AND turn < {turn_range.stop}"
    )
    tiled_postings = round_postings.join(salt_counts, "key", "left").selectExpr(
        "*",
        "explode(sequence(0L, coalesce(n_lanes, 1) - 1)) AS lane",
        f"turn div {_TILE_LINES} AS block",
    )
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in SKETCH_COLUMNS
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        tiled_probes.alias("x")
        .join(tiled_postings.alias("y").hint("merge"), ["key", "lane", "block"])
        .filter("y.size <= x.reach AND x.size <= y.reach AND y.line < x.line")
        .filter(
            f"({hamming_distance}) * {max_diff_ratio.denominator}L <= (x.size + y.size) * {max_diff_ratio.numerator}L"
        )
        .selectExpr("x.line", "y.line AS earlier")
    )


def _explode_pair_lines(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(line, earlier)) AS line")


def _verify_candidate_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``line`` with the first of its ``earlier`` candidates that meets the Jaccard threshold."""

    def verify(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, "tokens"):
            set_pairs = zip(
                to_byte_strings(block["tokens"]), to_byte_strings(block["others"])
            )
            is_match = pa.array(
                [meets_jaccard_threshold(*pair, threshold) for pair in set_pairs]
            )
            yield block.select(["line", "earlier"]).filter(is_match)

    earlier_sets = token_sets.selectExpr("line AS earlier", "tokens AS others")
    pairs_with_tokens = salted_join(pairs, earlier_sets, "earlier").join(
        token_sets.select("line", "tokens").hint("merge"), "line"
    )
    matches = pairs_with_tokens.mapInArrow(
        verify, pairs.select("line", "earlier").schema
    )
    return materialize(
        matches.groupBy("line").agg(*named_exprs(earlier="min(earlier)"))
    )


@cleans_up_scratch
def _find_similar_lines(
    texts: DataFrame, pairs: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``line`` that matches an ``earlier`` line with a different token set.

    One match is enough, so frequent keys are processed in rounds. A line is first compared with a
    small sample of the key's postings, which grows 32-fold per round until the line matches or the
    postings are exhausted. In a large cluster of near-duplicates, only lines with no match are
    compared with the whole cluster.
    """
    key_stats = postings.groupBy("key").agg(
        *named_exprs(
            n_lines="count(*)", least_size="min(size)", most_reach="max(reach)"
        )
    )
    turn_expr = f"floor({uniform_expr(0, 'line')} * n_lines) AS turn"
    postings = join_dimension(postings, key_stats, "key").filter(
        "least_size <= reach AND size <= most_reach"
    )
    postings = postings.selectExpr("* EXCEPT (least_size, most_reach)", turn_expr)
    token_sets = _materialize_token_sets(
        texts, _explode_pair_lines(pairs).union(postings.select("line"))
    )
    probes = postings = materialize(postings.join(token_sets.drop("tokens"), "line"))
    turn_range = range(_INITIAL_ROUND_SIZE)
    pairs = materialize(
        pairs.unionByName(
            _find_candidate_pairs(probes, postings, turn_range, threshold)
        ).distinct()
    )
    matches = [_verify_candidate_pairs(pairs, token_sets, threshold)]
    while (
        probes := materialize(
            probes.filter(f"n_lines > {turn_range.stop}").join(
                matches[-1], "line", "left_anti"
            )
        )
    ).count():
        turn_range = range(turn_range.stop, turn_range.stop * _ROUND_GROWTH_FACTOR)
        pairs = materialize(
            _find_candidate_pairs(probes, postings, turn_range, threshold).distinct()
        )
        candidate_sets = join_low_skew(
            token_sets, _explode_pair_lines(pairs).distinct(), "line", "left_semi"
        )
        matches.append(_verify_candidate_pairs(pairs, candidate_sets, threshold))
    return union_all(matches)


@cleans_up_scratch
def find_duplicate_lines(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    frequency_bits: int = FREQUENCY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``match_doc_id`` and ``match_line_no`` for every duplicate line.

    Lines are split on line feeds and numbered from 0. All lines are compared against the original
    input, so the reported match, one of possibly many, may itself be a duplicate. ``threshold`` is
    inclusive. Lines without words, including null and empty texts, are never duplicates. Token
    frequencies are counted in a hash table of ``2 ** frequency_bits`` slots, whose size affects
    only performance. See :mod:`~tillprint.llm.corpus` for how duplicate rows and extra columns are
    handled.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(1, 2) < exact_threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1")
    texts = select_texts(documents)
    lines = materialize(
        _compute_line_signatures(texts, exact_threshold, frequency_bits)
    )
    first_occurrences = (
        lines.groupBy("digest")
        .agg(*named_exprs(earlier="min(line)", n_copies="count(*)"))
        .filter("n_copies > 1")
    )
    lines = join_dimension(lines, first_occurrences.drop("n_copies"), "digest", "left")
    exact_duplicates = materialize(
        lines.filter("earlier < line").select("line", "earlier")
    )
    pairs, postings = _generate_candidates(
        lines.filter("earlier IS NULL OR earlier = line"), exact_threshold
    )
    keep_only(texts, exact_duplicates, pairs, postings)
    duplicates = exact_duplicates.unionByName(
        _find_similar_lines(texts, pairs, postings, exact_threshold)
    )
    return duplicates.selectExpr(
        "line.*", "earlier.doc_id AS match_doc_id", "earlier.line_no AS match_line_no"
    )


def _strip_duplicate_lines(documents: DataFrame, threshold: float) -> DataFrame:
    """Return packed documents with ``lines``, ``removed`` (line numbers or null) and ``remains`` (deduplicated text)."""
    removed_lines = (
        find_duplicate_lines(documents, threshold)
        .groupBy("doc_id")
        .agg(*named_exprs(removed="collect_list(line_no)"))
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return (
        join_low_skew(pack_documents(documents), removed_lines, "doc_id", "left")
        .selectExpr("*", r"split(text, '\n') AS lines")
        .selectExpr(
            "*",
            rf"if(removed IS NULL, given.text, array_join({retained_lines}, '\n')) AS remains",
        )
    )


@cleans_up_scratch
def remove_duplicate_lines(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, keeping all documents and columns.

    Also writes ``n_lines`` and ``n_removed``. Texts with no duplicate lines, including null texts,
    are unchanged. A text becomes empty if all its lines are removed.
    """
    return unpack_documents(
        _strip_duplicate_lines(documents, threshold),
        text="remains",
        n_lines="bigint(if(text = '', 0, size(lines)))",
        n_removed="bigint(coalesce(array_size(removed), 0))",
    )


@cleans_up_scratch
def remove_duplicate_lines_and_drop_emptied(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` and drop documents left with no words.

    Writes ``text`` and its length, ``n_chars``. Documents that had no words to begin with are kept unchanged.
    """
    retained = _strip_duplicate_lines(documents, threshold).filter(
        f"removed IS NULL OR remains RLIKE {literal(WORD_PATTERN)}"
    )
    return unpack_documents(retained, text="remains", n_chars="bigint(length(remains))")


register_pickle_by_value(__name__)
