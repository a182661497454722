"""Test features when the product dimension is too large to broadcast. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import re
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_records
from tests.inputs import make_raw_line, make_raw_df
from tests.plans import get_executed_plan
from tillprint.features import measures
from tillprint.features.history import Cutoffs, History
from tillprint.operators import buckets, joins
from tillprint.runtime.bounded import create_local_df
from tillprint.sources.tables import SCHEMAS

CUTOFFS = Cutoffs([dt.date(2011, 3, 1), dt.date(2011, 6, 1)])


@pytest.mark.parametrize("wanted", [set(measures.PRODUCT_MIX), {"in_top_group"}])
def test_product_mix_aggregates_within_customer_buckets_for_large_dimension(
    spark, monkeypatch, wanted
):
    lines = [
        make_raw_line(
            str(i),
            f"2011-0{1 + i % 5}-10 09:00",
            customer_id=i % 13,
            stock_code=str(10000 + (i % 3 if i % 4 else i)),
            description="RED KITE" if i % 3 else "BLUE MUG",
            price=1.0 + i % 7,
        )
        for i in range(200)
    ]
    keywords_df = create_local_df(
        spark, [("KITE", "toys", 1)], SCHEMAS["product_keywords"]
    )
    history = History.from_raw(make_raw_df(spark, lines), keywords_df)
    (expected_df,) = measures.product_mix(history, CUTOFFS, wanted)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    with patch.object(
        buckets, "materialize_bucketed", wraps=buckets.materialize_bucketed
    ) as materialize_spy:
        (mix_df,) = measures.product_mix(history, CUTOFFS, wanted)
    plans = "".join(
        map(
            get_executed_plan,
            [mix_df, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )
    assert not re.search(r"hashpartitioning\(customer_id#\w+, product_group", plans)
    assert_same_rows(
        collect_records(history.accounts.keep([mix_df])), collect_records(expected_df)
    )


@pytest.mark.parametrize(
    ("room", "sizes"),
    [(0, [0, 26]), (1, [20, 6]), (3, [25, 1]), (5, [26, 0]), (10, [26])],
)
def test_split_broadcast_join_shuffles_only_non_broadcast_keys_and_loses_no_rows(
    spark, monkeypatch, room, sizes
):
    stock_codes = ["10001"] * 20 + ["10002"] * 5 + ["10003", "99999", None]
    facts_df = create_local_df(
        spark, enumerate(stock_codes), "no int, stock_code string"
    )
    weights_df = create_local_df(
        spark, [(f"1000{i}", i) for i in range(10)], "stock_code string, weight int"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", room)
    splits = [
        collect_records(df)
        for df in joins.split_broadcast_join(facts_df, weights_df, "stock_code")
    ]
    assert [len(split) for split in splits] == sizes
    assert_same_rows(
        [row for split in splits for row in split],
        collect_records(facts_df.join(weights_df, "stock_code")),
    )
