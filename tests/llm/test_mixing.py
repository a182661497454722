from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, uses_python_udf
from tillprint.llm.mixing import (
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
    plan_mixture,
)
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.bounded import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
LEAF_SIZES = {
    ("en", "crawl"): 1000,
    ("en", "blogs"): 10,
    ("de", "crawl"): 60,
    ("en", "novels"): 5000,
    ("en", "spam"): 900,
}
RECIPE = MixtureConfig(
    domains={"novels": "books"},
    other_domain="web",
    source_weights={"spam": 0},
    max_epochs=2,
)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [10, 10, 20, 40, 0]),
        # The blogs source is exhausted; its unused budget goes only to its sibling source.
        (400, [80, 20, 100, 200, 0]),
        # German is exhausted; its unused budget goes only to English web sources.
        (2000, [860, 20, 120, 1000, 0]),
        # The whole web domain is exhausted; only then does unused budget go to books.
        (6001, [2000, 20, 120, 3861, 0]),
        (10**12, [2000, 20, 120, 10_000, 0]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, total, expected):
    rows = [
        (doc_id, "w " * size, *leaf)
        for doc_id, (leaf, size) in enumerate(LEAF_SIZES.items())
    ]
    budgets = compute_leaf_budgets(
        create_local_df(spark, rows, SCHEMA), replace(RECIPE, total_tokens=total)
    ).collect()
    assert {(row.lang, row.source): row.budget for row in budgets} == dict(
        zip(LEAF_SIZES, expected)
    )


def test_each_leaf_selects_prefix_of_shuffled_epochs_closest_to_budget(spark):
    rng = random.Random(1)
    leaves = [("en", "crawl")] * 12 + [
        ("en", "blogs"),
        ("de", "crawl"),
        (None, None),
        ("en", "novels"),
    ]
    rows = [
        (doc_id, "w " * rng.randint(1, 40), *rng.choice(leaves))
        for doc_id in range(2000)
    ]
    rows += [(-1 - i, text, "en", "blogs") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_local_df(spark, rows, SCHEMA)
    config = replace(RECIPE, max_epochs=3, lang_weights={"en": 4})
    token_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows
    }
    sort_keys_df = docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch").selectExpr(
        "epoch",
        uniform_expr(config.seed, "epoch", "doc_id"),
        "doc_id",
        "lang",
        "source",
    )
    budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(docs, config).collect()
    }
    assert sum(budgets.values()) == sum(token_counts.values())
    expected, offsets = [], defaultdict(int)
    for epoch, _, doc_id, *leaf in sorted(sort_keys_df.collect()):
        offset = offsets[tuple(leaf)]
        n_tokens = token_counts[doc_id]
        if n_tokens and offset + n_tokens / 2 <= budgets[tuple(leaf)]:
            expected.append((doc_id, epoch, offset))
        offsets[tuple(leaf)] += n_tokens
    plan_df = plan_mixture(docs.repartition(5), config)
    assert sorted(
        plan_df.select("doc_id", "epoch", "token_offset").collect()
    ) == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2} and not uses_python_udf(
        plan_df
    )


def test_upsamples_whole_documents_and_breaks_ties_by_longer_prefix(spark):
    docs = create_local_df(
        spark, [(1, "a b", "en", "crawl"), (2, None, "en", "crawl")], SCHEMA
    )
    mixture_df = mix_sources(docs, MixtureConfig(total_tokens=3))
    assert sorted(mixture_df.collect()) == [
        (1, "a b", "en", "crawl", 0),
        (1, "a b", "en", "crawl", 1),
    ]


@pytest.mark.parametrize(
    "options",
    [{"lang_weights": {"en": -1}}, {"other_weight": float("nan")}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)
