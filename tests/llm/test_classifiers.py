from __future__ import annotations

import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    words,
    write_tables,
)
from tillprint.llm import queries
from tillprint.llm.corpus import read_table
from tillprint.llm.linear import SparseRows, fit_linear_svm, fit_platt_scaling, sigmoid
from tillprint.llm.quality import QUALITY_CONFIG, train_quality
from tillprint.llm.toxicity import TOXICITY_CONFIG, drop_toxic, train_toxicity
from tillprint.runtime.bounded import create_local_df


def make_toxic_text(rng: random.Random) -> str:
    """Generate random text containing inflections of a made-up insult."""
    tokens = words(rng, 60) + [f"xyrwock{suffix}" for suffix in words(rng, 3, 1)]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(80, 5))
    labels = np.sign(dense @ rng.normal(size=5) + rng.normal(size=80))
    sparse = SparseRows(np.arange(81) * 5, np.tile(np.arange(5), 80), dense.ravel())
    solution = np.append(
        *fit_linear_svm(sparse.one_by_one(), labels, 0.5, 5, seed=1, tolerance=1e-4)
    )

    def objective(params):
        penalty = (
            params[:5] @ params[:5]
            + params[5] ** 2 / np.linalg.norm(dense, axis=1).mean()
        )
        return (
            penalty / 2
            + 0.5 * np.maximum(0, 1 - labels * (dense @ params[:5] + params[5])).sum()
        )

    assert all(
        objective(solution) <= objective(solution + step) + 1e-3
        for step in rng.normal(size=(2000, 6)) * 0.03
    )


def test_platt_scaling_recovers_known_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=40_000)
    labels = (rng.random(len(margins)) < sigmoid(2 * margins - 1)).astype(int)
    assert fit_platt_scaling(margins, labels, np.ones(len(labels))) == pytest.approx(
        (2, -1), abs=0.06
    )


def test_log_count_ratios_match_hand_computed_values():
    ratios = replace(QUALITY_CONFIG, min_evidence=1).log_count_ratios(
        np.array([[9, 0, 5, 0], [0, 9, 5, 0]])
    )
    assert ratios == pytest.approx([-np.log(19), np.log(19), 0, 0])


@pytest.mark.parametrize("design", [QUALITY_CONFIG, TOXICITY_CONFIG])
def test_features_are_independent_of_other_texts_in_batch(design):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["same same", "same other"]
    batch_features = design.features(pa.array(texts))
    for i, text in enumerate(texts):
        row_slice = slice(*batch_features.bounds[i : i + 2])
        single_features = design.features(pa.array([text]))
        assert np.array_equal(
            batch_features.columns[row_slice], single_features.columns
        )
        assert np.array_equal(batch_features.values[row_slice], single_features.values)


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy(spark, small_folder, query, label, modulus, remainder):
    sf_dir = str(Path(small_folder).with_name("sf0.01"))
    scores = collect_by_id(query(spark, sf_dir))
    labels = collect_by_id(read_table(spark, sf_dir, "labels"))
    assert len(scores) == read_table(spark, sf_dir, "documents").count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    pairs = [
        (row[label], scores[doc_id].predicted)
        for doc_id, row in labels.items()
        if scores[doc_id].held_out
    ]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for actual, predicted in pairs
                    if actual == class_label
                ]
            )
            >= 0.8
        )
    assert np.mean([actual == predicted for actual, predicted in pairs]) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rng = random.Random(1)
    documents = [
        (doc_id, make_toxic_text(rng) if doc_id % 3 == 0 else random_text(rng, 60))
        for doc_id in range(90)
    ]
    results = []
    for flip_held_out in (False, True):
        labels = [
            (
                doc_id,
                None,
                int(
                    (doc_id % 3 == 0)
                    != (flip_held_out and zlib.crc32(b"%d" % doc_id) % 4 == 2)
                ),
            )
            for doc_id in range(90)
        ]
        sf_dir = write_tables(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        results.append(collect_by_id(queries.toxicity_scores(spark, sf_dir)))
    assert results[0] == results[1]


def test_model_trained_on_sample_detects_unseen_inflections_and_scores_edge_cases(
    spark,
):
    rng = random.Random(2)
    train_texts = [
        make_toxic_text(rng) if doc_id % 4 == 0 else random_text(rng, 60)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    model = train_toxicity(
        make_documents_df(spark, train_texts),
        labels,
        replace(TOXICITY_CONFIG, sample_rows=120),
    )
    mixed_case_text = random_text(rng, 60) + " XYRWOCKS! Xyrwockest, xyrwocking"
    test_df = make_documents_df(
        spark,
        [
            make_toxic_text(rng),
            mixed_case_text,
            random_text(rng, 9000),
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = collect_by_id(model.score(test_df))
    assert scores[3].score == scores[4].score
    assert collect_by_id(drop_toxic(test_df, model)).keys() == set(
        range(2, 3 + len(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (1, None)], 0), ([(0, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["some text", "other text", None])
    model = train_quality(
        docs, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    assert [row.score for row in model.score(docs).collect()] == [score] * 3


def test_text_with_conflicting_labels_scores_one_half(spark):
    docs = make_documents_df(spark, ["", None])
    model = train_quality(
        docs, create_local_df(spark, [(0, 0), (1, 1)], "doc_id bigint, quality int")
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.5, 0.5]
    )
