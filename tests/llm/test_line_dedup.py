from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    words,
)
from tillprint.llm.line_dedup import (
    remove_duplicate_lines_and_drop_emptied,
    remove_duplicate_lines,
    find_duplicate_lines,
)
from tillprint.llm.prefixes import compute_line_signatures, build_prefix_postings


@settings(max_examples=400, deadline=None)
@given(
    st.integers(2, 300), st.integers(51, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_jaccard_threshold_share_prefix_key_that_passes_filters(
    n_shared, threshold_pct, split_ratio, seed
):
    threshold = Fraction(threshold_pct, 100)
    n_unshared = int(n_shared / threshold) - n_shared
    tokens = [f"{seed}-{i}" for i in range(n_shared + n_unshared)]
    split = int(split_ratio * n_unshared)
    doc_batch = pa.record_batch(
        {
            "doc_id": [0, 1],
            "text": [" ".join(tokens[split:]), " ".join(tokens[: split + n_shared])],
        }
    )
    token_frequencies = np.random.default_rng(seed).integers(0, 50, 64).astype(np.uint8)
    batches = build_prefix_postings(
        compute_line_signatures(doc_batch, token_frequencies, threshold), threshold
    )
    postings = [posting for batch in batches for posting in batch.to_pylist()]
    left, right = (
        {posting["key"]: posting for posting in postings if posting["doc_id"] == doc_id}
        for doc_id in (0, 1)
    )
    assert any(
        left[key]["size"] <= right[key]["reach"]
        and right[key]["size"] <= left[key]["reach"]
        for key in left.keys() & right.keys()
    )


@pytest.mark.parametrize(("threshold", "frequency_bits"), [("0.8", 20), ("0.6", 2)])
def test_duplicate_lines_match_brute_force(spark, threshold, frequency_bits):
    rng = random.Random(1)
    lines = [rng.choices("abcdefghijkl", k=rng.randrange(12)) for _ in range(300)]
    for length in (5, 8, 9, 16, 19, 33, 70, 900):
        original = words(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 4))
            for _ in range(20)
        ]
    hot_line = words(rng, 30)
    lines += [
        apply_random_edits(rng, hot_line, rng.randint(1, 9)) for _ in range(700)
    ] + [["The", "same"], ["same", "THE"]] * 150
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS * 2
    token_sets = {
        (doc_id, line_no): set(line.split())
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").encode().lower().split(b"\n"))
        if line.split()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_duplicate_of(key, other):
        return (
            other < key
            and len(token_sets[key] & token_sets[other]) * denominator
            >= len(token_sets[key] | token_sets[other]) * numerator
        )

    actual = find_duplicate_lines(
        make_documents_df(spark, texts), float(threshold), frequency_bits
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        key
        for key in token_sets
        if any(is_duplicate_of(key, other) for other in token_sets)
    ]
    assert all(is_duplicate_of(row[:2], row[2:]) for row in actual)


def test_removes_only_later_occurrences_of_duplicate_lines(spark):
    texts = [
        "a b c d\n\nown line\nd c b a",
        "a b c d e\n\nlast\n",
        "OWN  line",
        None,
        "",
    ]
    actual = collect_by_id(remove_duplicate_lines(make_documents_df(spark, texts)))
    assert [actual[doc_id][1:] for doc_id in range(5)] == [
        ("a b c d\n\nown line", 4, 1),
        ("\nlast\n", 4, 1),
        ("", 1, 1),
        (None, 0, 0),
        ("", 0, 0),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    actual = collect_by_id(
        remove_duplicate_lines_and_drop_emptied(
            make_documents_df(spark, ["a b", "a b\n \n", "a b\né", None, " "])
        )
    )
    assert actual == {
        0: (0, "a b", 3),
        2: (2, "é", 1),
        3: (3, None, None),
        4: (4, " ", 1),
    }


def test_rejects_threshold_of_one_half(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_lines(make_documents_df(spark, ["a"]), 0.5)
