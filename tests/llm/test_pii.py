"""PII detection and redaction tests. All addresses and numbers are synthetic or examples published in standards."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    uses_python_udf,
    write_tables,
)
from tillprint.llm import queries
from tillprint.llm.pii import find_pii, redact


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_core_detectors_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a.b@example.org",
        "x@y.z",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
    ]
    fragments += [
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        " ",
        " ",
        "\n",
        "é",
        "😀",
        "256",
        "0000000000007",
        "9" * 12,
        "1.2",
        "test",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ] + EDGE_CASE_TEXTS[:-1]
    report_df = queries.pii_report(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    actual = collect_by_id(report_df)
    assert len(actual) == len(texts) and not uses_python_udf(report_df)
    for doc_id, text in enumerate(texts):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        expected_spans = sum(spans_by_kind, [])
        assert actual[doc_id][1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in actual[doc_id].spans.split(",") if span in expected_spans
        ] == expected_spans


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "y" * 300_000 + " @",
        "+1" + "(" * 300_000,
        "x@" + "b." * 150_000 + "c",
    ]
    spans_df = find_pii(
        make_documents_df(
            spark, [f"{run}\n192.0.2.1" for run in runs] + ["a@b.c " * 20_000]
        )
    )
    counts = {
        row.doc_id: row["count"] for row in spans_df.groupBy("doc_id").count().collect()
    }
    assert counts == {0: 1, 1: 1, 2: 1, 3: 1, 4: 2, 5: 20_000}


def test_validates_matches_with_checksums_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE88370400440532013000": [],
        "my Amex is 3782 822463 10005": ["card"],
        "my Amex is 3782 822463 10006": [],
        "shelf 3782 822463 10005": [],
        "SSN: 078-05-1120": ["ssn"],
        "SSN: 000-05-1120": [],
        "part 078-05-1120": [],
        "(202) 555-0143 is my phone": ["phone"],
        "(202) 555-0143 " + "." * 40 + " phone": [],
        "from 2001:db8::8a2e:370:7334": ["ip"],
        "at 12:30:45": [],
    }
    texts = list(cases)
    spans = find_pii(make_documents_df(spark, texts)).collect()
    assert {
        text: [span.kind for span in spans if texts[span.doc_id] == text]
        for text in texts
    } == cases
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value for span in spans
    )


def test_context_keywords_raise_or_lower_score(spark):
    actual = collect_by_id(
        find_pii(
            make_documents_df(
                spark, ["version 10.0.0.1", "10.0.0.1", "server 10.0.0.1"]
            )
        )
    )
    assert [actual[doc_id].score for doc_id in range(3)] == [0.5, 0.75, 1.0]


def test_redaction_merges_overlapping_spans(spark):
    docs = make_documents_df(
        spark, ["é a@b.c and 192.0.2.1!", "me@192.0.2.1.example end", "nothing", None]
    )
    actual = collect_by_id(redact(docs, find_pii(docs)))
    assert [actual[doc_id].text for doc_id in range(4)] == [
        "é <EMAIL> and <IP>!",
        "<EMAIL> end",
        "nothing",
        None,
    ]
