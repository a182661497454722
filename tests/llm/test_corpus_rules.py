"""Tests for how all text operators handle empty tables, null ids, duplicate rows and extra columns."""

from __future__ import annotations

import random

import pytest

from tests.llm.texts import random_text
from tillprint.llm.corpus import unpack_documents, pack_documents
from tillprint.llm.decontamination import find_benchmark_leaks
from tillprint.llm.exact_dedup import find_exact_duplicates
from tillprint.llm.licenses import find_licenses
from tillprint.llm.line_dedup import find_duplicate_lines
from tillprint.llm.mixing import MixtureConfig, plan_mixture
from tillprint.llm.pii import find_pii
from tillprint.llm.quality import train_quality
from tillprint.llm.simhash import find_near_duplicates
from tillprint.llm.substring_dedup import remove_repeated_spans
from tillprint.llm.toxicity import train_toxicity
from tillprint.runtime.bounded import create_local_df
from tillprint.runtime.parallel import map_concurrently

SCHEMA = "doc_id bigint, text string, lang string, source string"
PASSAGE = random_text(random.Random(1), 40)
# The email address is synthetic.
ROWS = [
    (-(2**63), f"{PASSAGE}\nAll rights reserved, a@example.org", "en", "a"),
    (2, PASSAGE, None, "a"),
    (2**63 - 1, PASSAGE, "en", None),
    (4, None, None, None),
]
CONFLICTING_COLUMNS = "given count key label score words line lines epoch leaf fingerprint value start end n_tokens".split()


def labels(docs):
    return create_local_df(
        docs.sparkSession,
        [(2, 1, 0), (4, 0, 1)],
        "doc_id bigint, quality int, toxic int",
    )


def make_benchmark_df(docs):
    return create_local_df(
        docs.sparkSession,
        [(1, PASSAGE, 9)],
        "item_id bigint, text string, doc_id bigint",
    )


OPERATORS = {
    "quality": lambda docs: train_quality(docs, labels(docs)).score(docs),
    "toxicity": lambda docs: train_toxicity(docs, labels(docs)).score(docs),
    "decontamination": lambda docs: find_benchmark_leaks(docs, make_benchmark_df(docs)),
    "licences": find_licenses,
    "substrings": remove_repeated_spans,
    "personal data": find_pii,
    "exact copies": find_exact_duplicates,
    "near copies": find_near_duplicates,
    "lines": find_duplicate_lines,
    "mixing": lambda docs: plan_mixture(docs, MixtureConfig()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_dirty_input_matches_clean_input_and_empty_input_returns_no_rows(spark, name):
    clean_df = create_local_df(spark, ROWS, SCHEMA)
    dirty_df = create_local_df(
        spark, [*ROWS, *ROWS, (None, PASSAGE, "en", "a"), (2, "", "de", "b")], SCHEMA
    )
    dirty_df = dirty_df.selectExpr(
        *(f"'x' AS `{column}`" for column in CONFLICTING_COLUMNS), "*"
    )

    def run_operator(docs):
        result_df = OPERATORS[name](docs)
        return result_df.dtypes, sorted(result_df.collect(), key=repr)

    expected, actual, empty_result = map_concurrently(
        spark, run_operator, [clean_df, dirty_df, clean_df.limit(0)]
    )
    assert actual == expected and expected[1]
    assert empty_result == (expected[0], [])


def test_extra_columns_pass_through_regardless_of_name(spark):
    rows = [(1, "a", 1, 2), (1, "b", 3, 4), (2, None, 5, 6)]
    df = create_local_df(spark, rows, "a int, b string, c int, d int").toDF(
        "doc_id", "text", "given", "odd. `name`"
    )
    result_df = unpack_documents(pack_documents(df))
    assert result_df.dtypes == df.dtypes and sorted(result_df.collect()) == [
        (1, "b", 3, 4),
        (2, None, 5, 6),
    ]
