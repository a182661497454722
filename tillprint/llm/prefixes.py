"""Task-level kernels for the line set-similarity join: token ordering, join key generation and verification.

Prefix filter: two sets with a required overlap of ``o`` tokens share a token among the
``size - o + 1`` rarest of each. In a large corpus even rare tokens are too frequent to join on, so
the prefix is extended until the sets must share two tokens of one hash class (Wang et al., 2016),
and those token pairs are the join keys. Only the first token of each class lengthens the prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillprint.llm.tokens import (
    TextBuffer,
    TokenSpans,
    combine_hashes,
    to_byte_strings,
    enumerate_groups,
    counts_to_offsets,
    run_start_mask,
)
from tillprint.operators.sampling import splitmix64
from tillprint.runtime.parallel import register_pickle_by_value

SKETCH_COLUMNS = [f"sketch_{part}" for part in range(8)]

# Keys with at most this many lines are compared pairwise within their bucket, provided that yields few pairs per line.
_MAX_RARE_KEY_LINES = 64
_MAX_PAIRS_PER_POSTING = 2


def tokenize_lines(texts: list[bytes]) -> TokenSpans:
    return TextBuffer.of_bytes([text.lower() for text in texts]).words()


def frequency_slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    return (hashes >> (64 - slot_bits)).view(np.int64)


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-fraction.numerator * sizes // fraction.denominator)


def _count_token_classes(sizes: np.ndarray) -> np.ndarray:
    """Return a pair's hash class count from its smaller set's size: a power of two below the required overlap."""
    return 1 << (np.frexp(np.maximum(sizes // 4, 1))[1].astype(np.int64) - 1)


def _pack_as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each consecutive group of values into one binary value, which Spark transfers faster than an array."""
    offsets = (values.itemsize * counts_to_offsets(counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def compute_line_signatures(
    block: pa.RecordBatch, token_frequencies: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Return the position, set size, 128-bit digest, bitmap and rarest-token prefix of each line that has tokens.

    Each token flips one bit of the bitmap (``outline``), so the Hamming distance between two
    bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    words = tokenize_lines(to_byte_strings(block["text"]))
    hashes = words.hashes()
    newlines = np.flatnonzero(words.tape.symbols == ord("\n"))
    n_words = np.diff(np.searchsorted(words.starts, newlines))
    line_idx = np.repeat(
        np.arange(len(n_words), dtype=np.min_scalar_type(len(n_words))), n_words
    )
    slots = frequency_slots(hashes, len(token_frequencies).bit_length() - 1)
    order = np.argsort(
        (token_frequencies[slots].astype(np.uint64) << 56) | (hashes >> 8)
    )
    order = order[np.argsort(line_idx[order], kind="stable")]
    order = order[run_start_mask(hashes[order]) | run_start_mask(line_idx)]
    hashes, line_idx = hashes[order], line_idx[order]
    line_starts = np.flatnonzero(run_start_mask(line_idx))
    sizes = np.diff(line_starts, append=len(line_idx))
    prefix_lengths = np.minimum(
        sizes,
        sizes - _ceil_fraction(threshold, sizes) + 1 + _count_token_classes(sizes),
    )
    prefix_idx, position = enumerate_groups(prefix_lengths)
    first_lines = np.searchsorted(newlines, words.tape.text_starts - 1)
    text_idx = np.searchsorted(first_lines, line_idx[line_starts], "right") - 1
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].to_numpy()[text_idx],
            "line_no": (line_idx[line_starts] - first_lines[text_idx]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "digest_high": np.add.reduceat(hashes, line_starts).view(np.int64),
            "digest_low": np.add.reduceat(splitmix64(hashes), line_starts).view(
                np.int64
            ),
            "outline": np.bitwise_xor.reduceat(
                np.uint64(1) << (hashes >> 58), line_starts
            ).view(np.int64),
            "prefix": _pack_as_binary(
                hashes[line_starts[prefix_idx] + position].astype(np.uint32),
                prefix_lengths,
            ),
        }
    )


def _same_class_token_pairs(
    tokens: np.ndarray,
    prefix_lengths: np.ndarray,
    n_classes: np.ndarray,
    max_misses: np.ndarray,
):
    """Return the prefix index, join key and miss count of each same-class token pair within ``max_misses``.

    Positional filter: if a pair is the first that two sets share, the tokens before its second
    token include at most one shared token per class. The rest are misses, absent from the other set.
    """
    prefix_idx = np.repeat(np.arange(len(prefix_lengths)), prefix_lengths)
    class_offsets = counts_to_offsets(n_classes)
    class_idx = class_offsets[prefix_idx] + (tokens & (n_classes[prefix_idx] - 1))
    class_order = np.argsort(
        class_idx.astype(np.min_scalar_type(class_offsets[-1])), kind="stable"
    )
    rank_in_class, sorted_position = np.empty((2, len(tokens)), np.int64)
    rank_in_class[class_order] = enumerate_groups(np.bincount(class_idx))[1]
    sorted_position[class_order] = np.arange(len(tokens))
    cumulative_misses = counts_to_offsets(rank_in_class > 0)
    misses = (
        cumulative_misses[:-1]
        - cumulative_misses[counts_to_offsets(prefix_lengths)[prefix_idx]]
    )
    second, lag = enumerate_groups(
        np.where(misses <= max_misses[prefix_idx], rank_in_class, 0)
    )
    first = class_order[sorted_position[second] - lag - 1]
    pair = (tokens[first].astype(np.uint64) << 32) | tokens[second]
    return (
        prefix_idx[second],
        combine_hashes(n_classes[prefix_idx[second]].view(np.uint64), pair),
        misses[second],
    )


def build_prefix_postings(
    lines: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a posting per line and join key, with ``reach``, the largest set size that can still match on that key.

    The smaller set of a pair determines the class count, so a line emits keys for its own class
    count and, if it can match sets that use half as many classes, for that count too.
    """
    prefixes = to_byte_strings(lines["prefix"])
    tokens = np.frombuffer(b"".join(prefixes), np.uint32)
    prefix_lengths = np.array([*map(len, prefixes)]) // 4
    sizes = lines["size"].to_numpy().astype(np.int64)
    class_counts = _count_token_classes(sizes)
    min_match_sizes = _ceil_fraction(threshold, sizes)
    for n_classes, selected in (
        (class_counts, class_counts > 0),
        (class_counts // 2, _count_token_classes(min_match_sizes) < class_counts),
    ):
        min_partner_sizes = np.maximum(
            min_match_sizes, np.where(n_classes > 1, 4 * n_classes, 0)
        )
        max_misses = sizes - _ceil_fraction(
            threshold / (1 + threshold), sizes + min_partner_sizes
        )
        pair_args = (
            tokens[np.repeat(selected, prefix_lengths)],
            prefix_lengths[selected],
            n_classes[selected],
            max_misses[selected],
        )
        prefix_idx, keys, misses = _same_class_token_pairs(*pair_args)
        line_idx = np.flatnonzero(selected)[prefix_idx]
        max_total_size = (
            (sizes[line_idx] - misses)
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
        )
        columns = {
            name: lines[name].to_numpy()[line_idx]
            for name in ("doc_id", "line_no", "size", "outline")
        }
        max_match_size = (max_total_size - sizes[line_idx]).astype(np.int32)
        yield pa.record_batch(
            {"key": keys.view(np.int64), **columns, "reach": max_match_size}
        )


def generate_rare_key_pairs(
    postings: pa.Table, counts: np.ndarray, is_complete: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Pair each rare-key posting with every earlier line that passes the filters; pass other postings through unpaired."""
    names = ("doc_id", "line_no", "size", "reach", "outline")
    doc_id, line_no, size, max_match_size, bitmap = (
        postings[name].to_numpy() for name in names
    )
    key_idx, position = enumerate_groups(counts)
    is_compared = is_complete & (counts <= _MAX_RARE_KEY_LINES)
    posting_idx = np.flatnonzero(is_compared[key_idx])
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    candidates = []
    for lag in range(1, _MAX_RARE_KEY_LINES):
        posting_idx = posting_idx[position[posting_idx] >= lag]
        pairs = np.stack([posting_idx, posting_idx - lag])
        hamming_distance = np.bitwise_count(
            np.bitwise_xor(*bitmap[pairs]).view(np.uint64)
        ).astype(np.int64)
        may_match = (
            hamming_distance * max_diff_ratio.denominator
            <= size[pairs].sum(axis=0) * max_diff_ratio.numerator
        )
        candidates.append(
            pairs[
                :, may_match & (size[pairs] <= max_match_size[pairs[::-1]]).all(axis=0)
            ]
        )
    pairs = np.hstack(candidates)
    is_rare = (
        is_compared
        & (
            np.bincount(key_idx[pairs[0]], minlength=len(counts))
            <= _MAX_PAIRS_PER_POSTING * counts
        )
    )[key_idx]
    pairs = pairs[:, is_rare[pairs[0]]]
    is_ordered = np.where(
        np.equal(*doc_id[pairs]),
        np.greater(*line_no[pairs]),
        np.greater(*doc_id[pairs]),
    )
    later, earlier = np.where(is_ordered, pairs, pairs[::-1])
    paired = postings.take(later).append_column("match_doc_id", [doc_id[earlier]])
    paired = paired.append_column("match_line_no", [line_no[earlier]])
    return pa.concat_tables(
        [paired, postings.filter(~is_rare)], promote_options="default"
    )


def build_token_sets(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct token hashes and a sketch (a wider ``outline`` bitmap) of each line listed in ``numbers``."""
    lines = []
    for text, line_numbers in zip(
        to_byte_strings(block["text"]), block["numbers"].to_pylist()
    ):
        lines += map(text.split(b"\n").__getitem__, line_numbers)
    words = tokenize_lines(lines)
    hashes = words.hashes()
    line_idx = words.windows(1)[0]
    for start, stop in pairwise(words.bounds.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(hashes) | run_start_mask(line_idx)
    hashes = hashes[is_first_occurrence]
    line_idx = line_idx[is_first_occurrence]
    n_bits = 64 * len(SKETCH_COLUMNS)
    sketches = np.zeros((len(SKETCH_COLUMNS), len(lines)), np.uint64)
    np.bitwise_xor.at(
        sketches, (hashes % n_bits // 64, line_idx), np.uint64(1) << (hashes % 64)
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(block["doc_id"], block["numbers"].value_lengths()),
            "line_no": block["numbers"].flatten(),
            "tokens": _pack_as_binary(
                hashes, np.bincount(line_idx, minlength=len(lines))
            ),
            **dict(zip(SKETCH_COLUMNS, sketches.view(np.int64))),
        }
    )


def meets_jaccard_threshold(
    left_tokens: bytes, right_tokens: bytes, threshold: Fraction
) -> bool:
    """Return whether two sets from :func:`build_token_sets` have a Jaccard similarity of at least ``threshold``."""
    merged = np.sort(np.frombuffer(left_tokens + right_tokens, np.uint64))
    n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        n_shared * threshold.denominator
        >= (len(merged) - n_shared) * threshold.numerator
    )


register_pickle_by_value(__name__)
