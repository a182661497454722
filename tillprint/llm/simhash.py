"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

For any ``radius`` bits, a covering family of bit masks (Pagh, 2016) has a mask that excludes them
all. Two fingerprints within the Hamming radius therefore collide under some mask, so there are no
false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillprint.functions.expressions import named_exprs
from tillprint.llm.corpus import select_texts, exclude_documents
from tillprint.llm.counting import Batches, shared_postings
from tillprint.llm.tokens import (
    combine_hashes,
    distinct,
    to_byte_strings,
    iter_text_blocks,
)
from tillprint.operators.components import connected_components, label_local_components
from tillprint.operators.joins import join_dimension
from tillprint.operators.reshape import union_all
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

SHINGLE_WORDS = 4
DEFAULT_HAMMING_RADIUS = 4
MAX_HAMMING_RADIUS = 7
HASH_SEED = 42
BUCKET_SIZE = 1024

_SHINGLES_PER_CHUNK = 60_000
_ENTRY_SCHEMA = "key bigint, mask bigint, fingerprint bigint"


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as 8 little-endian bytes: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id`` and SimHash ``fingerprint`` as a signed 64-bit integer.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text shorter than a
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            packed = b"".join(
                fingerprint(text, shingle_words)
                for text in to_byte_strings(block["text"])
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> np.ndarray:
    """Build masks that extend ``base_mask`` such that any ``radius`` of the other bits are all excluded by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` selects the
    bits whose vector has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal to
    some ``v``. Unit vectors are assigned first, so that every mask selects at least one more bit.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    selected_bits = (
        np.bitwise_count(
            np.array(vectors)[:, None] & np.resize(vectors, len(free_bits))
        )
        & 1
    )
    return distinct(
        (selected_bits.astype(np.uint64) << np.array(free_bits, np.uint64)).sum(axis=1)
        | np.uint64(base_mask)
    )


def _build_lsh_entries(batches: Batches, radius: int) -> Batches:
    """Yield an entry per fingerprint and covering mask that extends its input mask, keyed by the selected bits."""
    for batch in batches:
        fingerprints, base_masks = (
            batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        for base_mask in distinct(base_masks):
            masks, members = np.broadcast_arrays(
                build_covering_masks(radius, int(base_mask))[:, None],
                fingerprints[base_masks == base_mask],
            )
            columns = {
                "key": combine_hashes(masks, members & masks),
                "mask": masks,
                "fingerprint": members,
            }
            yield pa.record_batch(
                {
                    name: values.flatten().view(np.int64)
                    for name, values in columns.items()
                }
            )


def _build_spanning_edges(batches: Batches, radius: int) -> Batches:
    """Yield a spanning forest of each bucket's pairs within ``radius``, with at most one edge per fingerprint."""
    for batch in batches:
        fingerprints = batch["members"].values.to_numpy()
        roots = fingerprints.copy()
        for start, stop in pairwise(batch["members"].offsets.to_pylist()):
            members = fingerprints[start:stop].view(np.uint64)
            left, right = np.nonzero(
                np.bitwise_count(members[:, None] ^ members) <= radius
            )
            if len(left) > len(members):
                roots[start:stop] = fingerprints[
                    start + label_local_components(len(members), left, right)
                ]
        yield pa.record_batch(
            {
                "a": fingerprints[fingerprints != roots],
                "b": roots[fingerprints != roots],
            }
        )


@cleans_up_scratch
def link_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = DEFAULT_HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the same distinct ``fingerprint`` values as all pairs within ``radius``.

    Fingerprints that collide under a mask are compared in one task, at most ``bucket_size`` of them.
    An oversized bucket is split by another covering family over the bits its mask excludes, which
    still avoids false negatives and halves the number of bits in which its members can differ.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS or bucket_size < 1 << radius:
        raise ValueError(
            f"The radius must be from 0 to {MAX_HAMMING_RADIUS}, and a bucket hold 2 ** radius fingerprints"
        )
    pending = fingerprints.selectExpr("0L AS mask", "fingerprint")
    edges = []
    n_pending = pending.count()
    build_entries = partial(_build_lsh_entries, radius=radius)
    while n_pending or not edges:
        collisions = materialize(
            shared_postings(
                pending,
                pending.columns,
                build_entries,
                _ENTRY_SCHEMA,
                n_pending * (2 << radius),
            )
        )
        oversized_buckets = (
            collisions.groupBy("key").count().filter(f"count > {bucket_size}")
        )
        flagged = join_dimension(collisions, oversized_buckets, "key", "left")
        buckets = (
            flagged.filter("count IS NULL")
            .groupBy("key")
            .agg(*named_exprs(members="collect_list(fingerprint)"))
        )
        edges.append(
            materialize(
                buckets.mapInArrow(
                    partial(_build_spanning_edges, radius=radius), "a bigint, b bigint"
                )
            )
        )
        pending = (
            flagged.filter("count IS NOT NULL").select("mask", "fingerprint").distinct()
        )
        n_pending = pending.count()
    return union_all(edges)


@cleans_up_scratch
def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints (see :func:`compute_fingerprints`) differ in at
    most ``radius`` bits. Documents with no words share fingerprint 0, which is matched like any
    other. Fingerprints are deduplicated before the search. See :mod:`~tillprint.llm.corpus` for
    duplicate rows and extra columns.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *named_exprs(first_id="min(doc_id)", n_docs="count(*)")
        )
    )
    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, radius, bucket_size)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "* EXCEPT (component)", "coalesce(component, fingerprint) AS component"
        )
    )
    duplicate_groups = (
        labelled.groupBy("component")
        .agg(*named_exprs(group_id="min(first_id)", size="sum(n_docs)"))
        .filter("size > 1")
    )
    group_lookup = join_dimension(labelled, duplicate_groups, "component").select(
        "fingerprint", "group_id"
    )
    return join_dimension(fingerprints, group_lookup, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(group_id, doc_id) AS component_id"
    )


@cleans_up_scratch
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns."""
    components = find_near_duplicates(documents, shingle_words, radius)
    return exclude_documents(documents, components.filter("component_id <> doc_id"))


register_pickle_by_value(__name__)
