from __future__ import annotations

import random
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    uses_python_udf,
    write_tables,
)
from tillprint.llm import queries
from tillprint.llm.license_texts import NOTICES, TEMPLATES, Template
from tillprint.llm.licenses import find_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_marker_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *PHRASES,
        "CC",
        "BY",
        "nc",
        "General Public",
        "public LICENSE",
        "all rights",
        "reserved",
        "é",
        "İ",
        "7",
    ]
    separators = [" ", "-", "\n", "_", ", ", "", " ", "\x7f"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(25))
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 3000,
        f"{random_text(rng, 50_000)} All Rights Reserved",
    ]
    report_df = queries.license_report(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    actual = collect_by_id(report_df)
    assert len(actual) == len(texts) and not uses_python_udf(report_df)
    for doc_id, text in enumerate(texts):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (pos, label)
            for pos in range(len(tokens))
            for phrase, label in PHRASES.items()
            if tokens[pos : pos + len(phrase.split())] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        row = actual[doc_id]
        assert row[1:6] == (
            len(tokens),
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(matches)


def test_every_template_matches_its_own_text(spark):
    spans = find_licenses(
        make_documents_df(spark, [f"see: {template.text}." for template in TEMPLATES])
    ).collect()
    exact_matches = {
        (row.doc_id, row.template)
        for row in spans
        if (row.first_word, row.similarity) == (1, 1)
    }
    assert exact_matches >= {
        (doc_id, template.name) for doc_id, template in enumerate(TEMPLATES)
    }


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    original = [f"w{i}" for i in range(20)]
    variants = [
        original[:7] + ["extra", "words"] + original[7:],
        original[:6] + original[7:13] + ["extra"] + original[13:],
        original[:9] + ["other"] + original[10:],
        original * 2,
        original[:10] + ["far"] * 30 + original[10:],
        original[10:] + original[:10],
        original[:12],
    ]
    template = Template("terms", "own", " ".join(original), min_similarity=0.8)
    spans_df = find_licenses(
        make_documents_df(spark, map(" ".join, variants)), [template]
    )
    assert sorted(
        spans_df.select("doc_id", "first_word", "stop_word", "similarity").collect()
    ) == [
        (0, 0, 22, 20 / 22),
        (1, 0, 20, 18 / 20),
        (2, 0, 20, 19 / 20),
        (3, 0, 20, 1),
        (3, 20, 40, 1),
    ]


def test_detects_reworded_license_notice(spark):
    (notice,) = [template.text for template in NOTICES if template.label == "mit"]
    reworded = notice.replace("any person", "anyone").replace(
        "free of charge", "entirely free of charge"
    )
    (span,) = find_licenses(make_documents_df(spark, [reworded])).collect()
    assert span.label == "mit" and 0.8 < span.similarity < 1


def test_accepts_empty_template_list_but_rejects_template_without_words(spark):
    assert find_licenses(make_documents_df(spark, ["cc by"]), []).count() == 0
    with pytest.raises(ValueError, match="blank"):
        find_licenses(
            make_documents_df(spark, ["cc by"]), [Template("blank", "none", "...")]
        )
