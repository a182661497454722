"""Substring deduplication: remove long repeated spans by compacting the corpus's De Bruijn graph.

Each window of ``k`` words is an edge that leads to the window starting one word later. A document
is a walk through this graph, and a repeated span is a path that is traversed more than once.

1. Use minimizers to filter out edges that cannot be repeated, which is most of them.
2. Group the remaining edges to find junctions: repeated edges whose occurrences are preceded or
   followed by different words. The start and end of a document count as branches.
3. Join the junctions back to the walks to split them into non-branching paths. Every walk that
   enters such a path follows it to the end, so this single join compacts paths of any length.
4. Read each path from its source offsets. It counts as repeated only if those words occur again.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillprint.functions.expressions import named_exprs
from tillprint.llm.corpus import WORD_PATTERN, regex_find_all, select_texts
from tillprint.llm.counting import Batches, shared_postings
from tillprint.llm.tokens import (
    TextBuffer,
    to_byte_strings,
    enumerate_groups,
    run_start_mask,
    rolling_reduce,
    iter_text_blocks,
)
from tillprint.operators.joins import join_low_skew, join_dimension
from tillprint.operators.sampling import splitmix64
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

WINDOW_WORDS = 35

_NO_WORD_SENTINEL = 0
_BYTES_PER_WORD = 5


def _extract_minimizer_runs(batches: Batches, k: int) -> Batches:
    """Yield runs of consecutive edges that share a minimizer (the lowest-hash half-window), keyed by its hash.

    Identical edges select the same half-window at the same offset, so they fall in different runs.
    """
    minimizer_width = (k + 1) // 2
    for block in iter_text_blocks(batches):
        words = TextBuffer.of_bytes(to_byte_strings(block["text"])).words()
        half_window_hashes = rolling_reduce(words.hashes(), minimizer_width)
        sort_keys = (half_window_hashes << 32) | np.arange(
            len(half_window_hashes), dtype=np.uint64
        )
        text_idx, window_starts = words.windows(k)
        minimizer_idx = rolling_reduce(sort_keys, k - minimizer_width + 1, np.minimum)[
            window_starts
        ].astype(np.uint32)
        run_starts = np.flatnonzero(run_start_mask(minimizer_idx))
        first_edge = (
            window_starts[run_starts] - words.bounds[text_idx[run_starts]]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "key": splitmix64(half_window_hashes[minimizer_idx[run_starts]]).view(
                    np.int64
                ),
                "doc_id": block["doc_id"].to_numpy()[text_idx[run_starts]],
                "first": first_edge,
                "n_edges": np.diff(run_starts, append=len(minimizer_idx)).astype(
                    np.int32
                ),
            }
        )


@cleans_up_scratch
def _find_candidate_documents(texts: DataFrame, k: int) -> DataFrame:
    """Return the documents that may contain repeated edges, with the ``firsts`` and ``stops`` of the candidate ranges."""
    (corpus_stats,) = texts.agg(
        *named_exprs(n_bytes="coalesce(sum(octet_length(text)), 0)")
    ).collect()
    schema = "key bigint, doc_id bigint, first int, n_edges int"
    estimated_postings = 4 * corpus_stats.n_bytes // (_BYTES_PER_WORD * (k + 3))
    shared_runs = shared_postings(
        texts,
        ["doc_id"],
        partial(_extract_minimizer_runs, k=k),
        schema,
        estimated_postings,
    )
    run_bounds = shared_runs.groupBy("doc_id").agg(
        *named_exprs(
            opened="collect_list(first)", closed="collect_list(first + n_edges)"
        )
    )
    merged_ranges = run_bounds.selectExpr(
        "doc_id",
        "sort_array(array_except(opened, closed)) AS firsts",
        "sort_array(array_except(closed, opened)) AS stops",
    )
    return materialize(join_low_skew(texts, merged_ranges, "doc_id"))


def _extract_candidate_edges(batches: Batches, k: int) -> Batches:
    """Yield each candidate edge with its position and the hashes of the preceding and following words."""
    for block in iter_text_blocks(batches):
        words = TextBuffer.of_bytes(to_byte_strings(block["text"])).words()
        hashes = words.hashes()
        starts = block["firsts"].flatten().to_numpy()
        stops = block["stops"].flatten().to_numpy()
        range_idx, offset = enumerate_groups(stops - starts)
        text_idx = enumerate_groups(block["firsts"].value_lengths().to_numpy())[0][
            range_idx
        ]
        position = starts[range_idx] + offset
        word_idx = words.bounds[text_idx] + position
        padded_hashes = np.append(hashes.view(np.int64), _NO_WORD_SENTINEL)
        yield pa.record_batch(
            {
                "edge": rolling_reduce(hashes, k)[word_idx].view(np.int64),
                "doc_id": block["doc_id"].to_numpy()[text_idx],
                "place": position.astype(np.int32),
                "before": np.where(
                    position > 0, padded_hashes[word_idx - 1], _NO_WORD_SENTINEL
                ),
                "after": np.where(
                    word_idx + k < words.bounds[text_idx + 1],
                    padded_hashes[word_idx + k],
                    _NO_WORD_SENTINEL,
                ),
            }
        )


def _find_path_boundaries(candidates: DataFrame, k: int) -> DataFrame:
    """Return the sorted positions at which each document's walk moves from one path to the next."""
    schema = "edge bigint, doc_id bigint, place int, before bigint, after bigint"
    edges = candidates.mapInArrow(partial(_extract_candidate_edges, k=k), schema)
    branch_exprs = {
        name: f"min({neighbour_col}) < max({neighbour_col}) OR min({neighbour_col}) = {_NO_WORD_SENTINEL}"
        for name, neighbour_col in (("opens", "before"), ("closes", "after"))
    }
    junctions = (
        edges.groupBy("edge")
        .agg(*named_exprs(n="count(*)", **branch_exprs))
        .filter("n > 1 AND (opens OR closes)")
    )
    junction_occurrences = join_dimension(
        edges.select("edge", "doc_id", "place"), junctions.drop("n"), "edge"
    )
    boundaries = junction_occurrences.selectExpr(
        "doc_id",
        "explode(array(if(opens, place, NULL), if(closes, place + 1, NULL))) AS cut",
    )
    return boundaries.groupBy("doc_id").agg(
        *named_exprs(cuts="sort_array(collect_set(cut))")
    )


@cleans_up_scratch
def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return a row per occurrence of a repeated path: ``doc_id``, ``first_word``, ``stop_word``, ``path`` and ``n_occurrences``.

    Word offsets are zero-based and the stop is exclusive; ``path`` is the SHA-256 of the words.
    Spans may overlap, and together cover exactly the windows of ``window_words`` words that also
    occur elsewhere, in the same document or another. Null, empty and shorter texts have no spans.
    See :mod:`~tillprint.llm.corpus` for duplicate rows and extra columns.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    candidates = _find_candidate_documents(select_texts(documents), window_words)
    walks = join_low_skew(
        candidates.select("doc_id", "text"),
        _find_path_boundaries(candidates, window_words),
        "doc_id",
    )
    paths = (
        walks.selectExpr(
            "doc_id", "cuts", f"{regex_find_all('text', WORD_PATTERN)} AS words"
        )
        .selectExpr("*", "posexplode(slice(cuts, 2, size(cuts))) AS (n, next_cut)")
        .selectExpr(
            "doc_id",
            "words",
            "cuts[n] AS first_word",
            f"next_cut + {window_words - 1} AS stop_word",
        )
    )
    digest_expr = "unhex(sha2(array_join(slice(words, first_word + 1, stop_word - first_word), ' '), 256))"
    paths = materialize(
        paths.selectExpr("doc_id", "first_word", "stop_word", f"{digest_expr} AS path")
    )
    repeated_paths = (
        paths.groupBy("path")
        .agg(*named_exprs(n_occurrences="count(*)"))
        .filter("n_occurrences > 1")
    )
    return join_dimension(paths, repeated_paths, "path").select(
        "doc_id", "first_word", "stop_word", "path", "n_occurrences"
    )


def _strip_spans(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        texts = to_byte_strings(block["text"])
        words = TextBuffer.of_bytes(texts).words()
        n_removed = np.zeros(len(texts), np.int64)
        for text_idx in np.flatnonzero(block["firsts"].is_valid()):
            word_slice = slice(*words.bounds[text_idx : text_idx + 2])
            word_starts = words.starts[word_slice] - words.tape.text_starts[text_idx]
            start_counts, stop_counts = (
                np.bincount(
                    block[name][text_idx].values, minlength=len(word_starts) + 1
                )
                for name in ("firsts", "stops")
            )
            word_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
            byte_mask = np.repeat(
                np.append(True, word_mask),
                np.diff(word_starts, prepend=0, append=len(texts[text_idx])),
            )
            texts[text_idx] = np.frombuffer(texts[text_idx], np.uint8)[
                byte_mask
            ].tobytes()
            n_removed[text_idx] = len(word_starts) - word_mask.sum()
        columns = {
            "doc_id": block["doc_id"],
            "text": texts,
            "n_words": words.counts(),
            "n_removed": n_removed,
        }
        yield pa.record_batch(columns)


@cleans_up_scratch
def remove_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans from :func:`find_repeated_spans`, returning ``doc_id``, ``text``, ``n_words`` and ``n_removed``.

    Every occurrence is removed, including the first, along with each word's trailing whitespace.
    The rest of the text is unchanged; a null text is returned as an empty string.
    """
    spans = find_repeated_spans(documents, window_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        *named_exprs(firsts="collect_list(first_word)", stops="collect_list(stop_word)")
    )
    texts_with_spans = join_low_skew(
        select_texts(documents), spans_by_doc, "doc_id", "left"
    )
    stripped = texts_with_spans.mapInArrow(
        _strip_spans, "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    )
    return stripped.selectExpr("doc_id", "string(text) AS text", "n_words", "n_removed")


register_pickle_by_value(__name__)
