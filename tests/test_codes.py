"""Tests for dictionary encoding of string columns. All invoice lines are synthetic."""

from __future__ import annotations

from unittest.mock import patch

from tests.compare import assert_same_rows, collect_records
from tests.inputs import EDGE_CASE_LINES, make_raw_line, make_raw_df
from tillprint.features.history import History
from tillprint.operators import buckets, codes
from tillprint.operators.buckets import SkewAwareBuckets
from tillprint.operators.codes import DictionaryEncoder
from tillprint.runtime.bounded import create_local_df
from tillprint.warehouse import staging


def test_rare_long_and_null_strings_are_not_encoded(spark, monkeypatch):
    pairs = [
        *[
            ("a", "bc"),
            ("ab", "c"),
            ("a", ""),
            ("a", None),
            (None, None),
            ("a", "é" * 3000),
        ]
        * 2,
        ("a", "rare"),
    ]
    df = create_local_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, code string, text string",
    )
    encoder = DictionaryEncoder.learn(df, ["code", "text"])
    encoded_df = encoder.encode(df)
    assert sorted(
        row.no for row in encoded_df.filter("_code IS NOT NULL").collect()
    ) == [0, 1, 2, 6, 7, 8]
    assert_same_rows(collect_records(encoder.decode(encoded_df)), collect_records(df))
    monkeypatch.setattr(codes, "MAX_BROADCAST_ROWS", 2)
    assert DictionaryEncoder.learn(df, ["code", "text"]) is None


def test_large_history_encodes_frequent_strings_before_shuffle_and_preserves_lines(
    spark, monkeypatch
):
    sales = [
        make_raw_line(
            str(i // 2), customer_id=i % 40 if i % 2 else None, quantity=1 + i % 9
        )
        for i in range(400)
    ]
    duplicates = [line | {"description": " red kite"} for line in sales[:50]]
    description_variants = [
        line | {"description": f"KITE {i}"} for i, line in enumerate(sales[:50])
    ]
    raw_df = make_raw_df(
        spark,
        [
            *sales,
            *duplicates,
            *description_variants,
            *description_variants,
            *EDGE_CASE_LINES,
        ],
    )
    expected = collect_records(
        staging.select_clean_lines(staging.stage_lines(raw_df)).drop("line_id")
    )
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    with patch.object(
        SkewAwareBuckets, "deal", autospec=True, side_effect=SkewAwareBuckets.deal
    ) as repartition_spy:
        history = History.from_raw(raw_df)
    shuffle_inputs = [
        call.args[1]
        for call in repartition_spy.call_args_list
        if "description" in call.args[1].columns
    ]
    assert [
        df.filter("stock_code = '10001' AND description = 'RED KITE'").count()
        for df in shuffle_inputs
    ] == [0, 0]
    assert_same_rows(collect_records(history.lines), expected)
