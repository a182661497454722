from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.texts import collect_by_id, random_text, words, write_tables
from tillprint.llm.corpus import read_table
from tillprint.runtime.scratch import materialize

TOXIC_DOC_IDS = set(range(0, 90, 3))
COPY, REWRAPPED, LEAKED, FOOTER, LONG, NULL, BLANK = range(100, 107)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Synthetic corpus with a test case injected for each stage; "xyrwock" is a placeholder for an insult."""
    rng = random.Random(1)
    benchmark_item = random_text(rng, 25)
    article_words = words(rng, 300)
    texts = {
        doc_id: random_text(rng, 60)
        + " xyrwock xyrwocks" * 2 * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(90)
    }
    texts[1] += "\nvisit our shop today"
    texts[2] = " ".join(article_words)
    texts |= {
        COPY: texts[4],
        REWRAPPED: "\n".join(
            " ".join(article_words[start : start + 30]) for start in range(0, 300, 30)
        ),
        LEAKED: f"{random_text(rng, 30)} {benchmark_item} {random_text(rng, 30)}",
        FOOTER: f"{random_text(rng, 30)}\nVisit our shop today now",
        LONG: random_text(rng, 30_000),
        NULL: None,
        BLANK: " ",
    }
    documents = [
        (
            doc_id,
            text,
            ("en", "de", None)[doc_id % 5 % 3],
            ("src0", "src12", None)[doc_id % 7 % 3],
            text and len(text),
        )
        for doc_id, text in texts.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[*documents, documents[5], (None, "no id")],
        labels=[(doc_id, None, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(75)],
        benchmark=[(1, benchmark_item)],
    )


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents").selectExpr(
        "*", "'mine' AS score", "7 AS lines", "0 AS component_id"
    )
    input_dtypes = docs.dtypes
    remaining_ids = {*range(90), *range(COPY, BLANK + 1)}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, {COPY}, {REWRAPPED, BLANK}, {LEAKED}]
    ):
        docs = materialize(stage(spark, docs.union(docs.filter("doc_id = 7")), folder))
        remaining_ids -= removed_ids
        assert (
            collect_by_id(docs).keys() == remaining_ids and docs.dtypes == input_dtypes
        )
    docs_by_id = collect_by_id(docs)
    assert (
        "shop" in docs_by_id[1].text
        and "shop" not in docs_by_id[FOOTER].text
        and docs_by_id[NULL].text is None
    )
    assert all(
        row.n_chars == (row.text and len(row.text)) and row.score == "mine"
        for row in docs_by_id.values()
    )
    mixture_rows = corpus_pipeline.mix_documents(spark, docs, folder).collect()
    assert mixture_rows and all(
        row[:-1] == tuple(docs_by_id[row.doc_id]) for row in mixture_rows
    )
    end_to_end_rows = (
        corpus_pipeline.run(spark, folder).select("doc_id", "epoch").collect()
    )
    assert sorted(end_to_end_rows) == sorted(
        (row.doc_id, row.epoch) for row in mixture_rows
    )


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    mixture_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (
        mixture_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
        and mixture_df.count() == 0
    )
