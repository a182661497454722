from __future__ import annotations

import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tillprint.llm import queries
from tillprint.llm.corpus import read_table
from tillprint.llm.decontamination import find_benchmark_leaks, drop_contaminated
from tillprint.llm.templates import NAME, NUMBER, UNIT, Templates
from tillprint.runtime.bounded import create_local_df

# The benchmark questions are synthetic.
ITEM_TEMPLATE = (
    "{0} walks {2} {3} to the old mill and gives {1} {4} ripe plums. Then {5} eats {6} plums while {7} rests"
    " by the river. How many plums does {8} still carry?"
)
ITEM = ITEM_TEMPLATE.format("Tom", "Anna", 12, "km", 7, "Anna", "three", "Tom", "Anna")
SHORT_ITEM = "Name the longest river of Zembla"
NUMERIC_ITEM = "1, 2, 3, 5, 8, 13, 21, 34, 55, 89"
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, SHORT_ITEM),
    (None, NUMERIC_ITEM),
    (5, "True"),
    (6, None),
    (7, ""),
]
CASES = {
    "verbatim": (ITEM, {1}),
    "other values": (
        ITEM_TEMPLATE.format(
            "Zoë", "Ravi", "1,200.5", "miles", "nine", "Ravi", 4, "Zoë", "Ravi"
        ),
        {1},
    ),
    "lower case": (ITEM.lower(), {1}),
    "capitals and other marks": (ITEM.upper().replace(" ", " |\n"), {1}),
    "a word inserted": (ITEM.replace("eats", "quickly eats"), {1}),
    "first half": (" ".join(ITEM.split()[:15]), {1}),
    "inconsistent names": (
        ITEM_TEMPLATE.format("Al", "Bo", 12, "km", 7, "Cy", 3, "Di", "Ed"),
        set(),
    ),
    "one phrase": (" ".join(ITEM.split()[3:12]), set()),
    "short item": ("name the longest river of Zembla?", {2, 3}),
    "same figures": (NUMERIC_ITEM, {None}),
    "other figures": ("4, 9, 16, 25, 36, 49, 64, 81, 100, 121", set()),
    "trivial item": ("True", set()),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, BENCHMARK, "item_id bigint, text string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    case_texts = [
        f"😀 {random_text(rng, 30)} {passage} {random_text(rng, 30)}"
        for passage, _ in CASES.values()
    ]
    return [*case_texts, f"{random_text(rng, 50_000)} {ITEM}", *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def leaks(spark, texts, benchmark):
    return find_benchmark_leaks(make_documents_df(spark, texts), benchmark).collect()


def test_assigns_slot_types_to_tokens():
    templates = Templates.of(
        ["The Émile pays $1,200.50 for 3kg, or two hours; m NASA".encode(), b"7", b"m"]
    )
    assert templates.slots.tolist() == [
        0,
        NAME,
        0,
        UNIT,
        NUMBER,
        0,
        NUMBER,
        UNIT,
        0,
        NUMBER,
        UNIT,
        0,
        0,
        NUMBER,
        0,
    ]


@pytest.mark.parametrize("case", CASES)
def test_injected_passage_matches_expected_items(leaks, case):
    item_ids = [
        leak.item_id for leak in leaks if leak.doc_id == list(CASES).index(case)
    ]
    assert set(item_ids) == CASES[case][1] and len(item_ids) == len(set(item_ids))


def test_leak_reports_offsets_and_changed_token_count(leaks, texts):
    leaks_by_id = {leak.doc_id: leak for leak in leaks}
    assert max(leaks_by_id) == len(CASES)
    for doc_id in (0, len(CASES)):
        leak = leaks_by_id[doc_id]
        assert (
            texts[doc_id][leak.start : leak.end],
            leak.n_covered,
            leak.n_changed,
        ) == (ITEM[:-1], leak.n_tokens, 0)
    assert (leaks_by_id[1].n_covered, leaks_by_id[1].n_changed) == (
        leaks_by_id[1].n_tokens,
        9,
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [ITEM, None]), benchmark.limit(0)
        ).count()
        == 2
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_folder
):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, small_folder, "benchmark").collect()
    ]
    documents = collect_by_id(read_table(spark, small_folder, "documents"))
    expected = {
        doc_id: any(item in " ".join(row.text.split()) for item in items)
        for doc_id, row in documents.items()
    }
    actual = collect_by_id(queries.contaminated_documents(spark, small_folder))
    assert {
        doc_id: row.contaminated for doc_id, row in actual.items()
    } == expected and any(expected.values())
