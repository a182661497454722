from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    random_text,
    words,
)
from tillprint.definitions import get_definition_sql
from tillprint.llm import queries
from tillprint.llm.substring_dedup import remove_repeated_spans, find_repeated_spans


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_equals_brute_force(spark, texts, k):
    tokenized_docs = [split(text) for text in texts]
    ngram_counts = Counter(
        tuple(tokens[start : start + k])
        for tokens in tokenized_docs
        for start in range(len(tokens) - k + 1)
    )
    actual = collect_by_id(remove_repeated_spans(make_documents_df(spark, texts), k))
    assert len(actual) == len(texts)
    for doc_id, tokens in enumerate(tokenized_docs):
        repeat_starts = [
            start
            for start in range(len(tokens) - k + 1)
            if ngram_counts[tuple(tokens[start : start + k])] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(k)
        }
        expected_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        row = actual[doc_id]
        assert (split(row.text), row.n_words, row.n_removed) == (
            expected_tokens,
            len(tokens),
            len(removed_positions),
        )


def test_dedup_matches_brute_force_on_shared_passages_duplicates_and_cycles(spark):
    rng = random.Random(1)
    shared_tokens = words(rng, 90)
    original_tokens = words(rng, 400)
    repeated_text = random_text(rng, 40)
    texts = [
        f"{random_text(rng, 20)} {' '.join(shared_tokens[rng.randrange(40) : -rng.randrange(1, 30)])}"
        for _ in range(60)
    ]
    texts += [
        " ".join(apply_random_edits(rng, original_tokens, 6)) for _ in range(8)
    ] + [random_text(rng, 50)] * 40
    texts += [
        f"{repeated_text} {random_text(rng, 30_000)} {repeated_text}",
        "la " * 35,
        "lo " * 36,
        "tick tock " * 60,
        *EDGE_CASE_TEXTS,
    ]
    for length in (34, 35):
        passage = random_text(rng, length)
        texts += [f"one {passage} two", f"three {passage} four"]
    assert_equals_brute_force(spark, texts, 35)


@pytest.mark.parametrize("k", [1, 6, 11])
def test_dedup_matches_brute_force_on_densely_branching_graph(spark, k):
    rng = random.Random(k)
    vocabulary = {1: words(rng, 3000), 6: "abcd", 11: "ab"}[k]
    assert_equals_brute_force(
        spark,
        [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(80)],
        k,
    )


def test_paths_are_compacted_between_branches(spark):
    spans_df = find_repeated_spans(
        make_documents_df(spark, ["a b c d e f g", "x a b c d e f g y", "c d e z"]), 3
    )
    actual = {tuple(row) for row in spans_df.drop("path").collect()}
    assert actual == {
        (0, 0, 4, 2),
        (0, 2, 5, 3),
        (0, 3, 7, 2),
        (1, 1, 5, 2),
        (1, 3, 6, 3),
        (1, 4, 8, 2),
        (2, 0, 3, 3),
    }


def test_preserves_whitespace_in_remaining_text(spark):
    actual = collect_by_id(
        remove_repeated_spans(
            make_documents_df(spark, [" é\n\na b  c\tend\n", "a b c", None]), 3
        )
    )
    assert [actual[doc_id].text for doc_id in range(3)] == [" é\n\nend\n", "", ""]


def test_dedup_report_matches_sql_definition(spark, small_folder):
    report_df = queries.substring_dedup_report(spark, small_folder)
    assert_matches_sql(
        report_df, get_definition_sql("substring_dedup_report"), small_folder
    )
