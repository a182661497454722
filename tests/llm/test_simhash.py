from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    random_text,
    words,
    write_tables,
)
from tillprint.llm import queries
from tillprint.llm.simhash import (
    link_similar_fingerprints,
    build_covering_masks,
    drop_near_duplicates,
    compute_fingerprints,
)
from tillprint.runtime.bounded import create_local_df


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, int(build_covering_masks(max(radius, 1))[1])):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
        assert len(masks) < 2 << radius and all(
            int(mask) & fixed_mask == fixed_mask != int(mask) for mask in masks
        )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = (
        [random_text(rng, rng.randint(1, 6)) for _ in range(40)]
        + EDGE_CASE_TEXTS
        + ["a b " * 40_000, "The Same"] * 2
    )
    for _ in range(4):
        tokens = words(rng, 400)
        for _ in range(25):
            tokens = apply_random_edits(rng, tokens, 2)
            texts.append(" ".join(tokens))
    texts += ["the\tsame"] * 100
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    doc_ids = range(len(texts))
    edges = (
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = reference_connected_components(doc_ids, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 4
        for doc_id, root_id in expected.items()
    )
    actual = collect_by_id(
        queries.near_duplicate_groups(
            spark, write_tables(tmp_path, documents=enumerate(texts))
        )
    )
    assert actual == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in doc_ids
    }


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 5)))
        for _ in range(500)
    }
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(df, radius=4, bucket_size=16).collect()
    expected = reference_connected_components(
        fingerprints,
        ((a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4),
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_fingerprint_uses_spark_xxhash64_and_sets_tied_bits_to_zero(spark):
    (expected,) = spark.sql("SELECT xxhash64('a b c d') & xxhash64('b c d é')").first()
    assert (
        compute_fingerprints(make_documents_df(spark, ["A b\nc  d é"]))
        .first()
        .fingerprint
        == expected
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    assert collect_by_id(
        drop_near_duplicates(
            make_documents_df(spark, ["a b c", None, "A  B C", " ", "d"])
        )
    ).keys() == {0, 1, 4}
