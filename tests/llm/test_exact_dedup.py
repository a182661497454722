from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tillprint.definitions import get_definition_sql
from tillprint.llm import queries
from tillprint.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillprint.llm.trie import PatriciaTrie


@given(st.lists(st.text("ab\x00", min_size=1, max_size=6).map(str.encode)))
def test_trie_behaves_like_dict(keys):
    trie, expected = PatriciaTrie(), {}
    for i, key in enumerate(keys):
        assert trie.insert(key, i) == expected.setdefault(key, i)
    assert sorted(trie.spill()) == sorted(expected.items())
    assert trie.n_bytes == 0


def test_trie_spills_largest_subtree_first():
    trie = PatriciaTrie()
    for key in (b"apple", b"berry", b"bean", b"beet"):
        trie.insert(key, True)
    assert {key for key, _ in trie.spill(trie.n_bytes - 1)} == {
        b"berry",
        b"bean",
        b"beet",
    }


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 5000, 0])
def test_duplicate_groups_match_brute_force_for_any_spill_threshold(spark, trie_bytes):
    rng = random.Random(1)
    originals = [random_text(rng, rng.randint(1, 30)) for _ in range(150)]
    texts = [
        rng.choice(originals).replace(" ", rng.choice([" ", "  ", "\n", ""]))
        for _ in range(500)
    ]
    texts += ["one large group"] * 600 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            (-len(text or ""), doc_id)
        )
    actual = collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts), trie_bytes=trie_bytes)
    )
    assert len(actual) == len(texts)
    for normalized_text, members in groups.items():
        canonical_id = min(members)[1]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for _, doc_id in members:
            assert actual[doc_id] == (
                doc_id,
                canonical_id,
                len(members),
                doc_id == canonical_id,
                digest,
            )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    assert collect_by_id(
        drop_exact_duplicates(
            make_documents_df(spark, ["ab", "a b", "a\tb", "A b", None, ""])
        )
    ).keys() == {1, 3, 4}


def test_query_matches_reference_sql(spark, small_folder):
    groups_df = queries.exact_duplicate_groups(spark, small_folder)
    assert_matches_sql(
        groups_df, get_definition_sql("exact_duplicate_groups"), small_folder
    )
