"""Tests for shuffle avoidance and skew handling on bucketed tables. All invoice lines are synthetic."""

from __future__ import annotations

import datetime as dt
import re
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_records
from tests.inputs import make_raw_line, make_raw_df
from tests.plans import get_executed_plan, capture_writes
from tillprint.features import labels, measures, queries
from tillprint.features.customer import customer_features
from tillprint.features.history import Cutoffs, History
from tillprint.features.leakage import leakage_audit
from tillprint.functions.expressions import named_exprs
from tillprint.operators import buckets
from tillprint.propensity import monitoring
from tillprint.propensity.queries import load_trees
from tillprint.runtime.bounded import create_local_df
from tillprint.settings import DEFAULT_SETTINGS
from tillprint.sources.tables import SCHEMAS
from tillprint.warehouse import staging, star

CUTOFFS = Cutoffs([dt.date(2011, 3, 1), dt.date(2011, 6, 1)])


@pytest.fixture(scope="module")
def raw(spark):
    """Build skewed input where one account has half of all lines, including 150 duplicates of one line."""
    lines = [
        make_raw_line(
            str(i // 3),
            f"2011-0{1 + i // 3 % 5}-1{i // 3 % 7} 09:00",
            customer_id=i // 3 % 23 or None,
            stock_code=f"1000{i % 7}",
            quantity=1 + i % 11,
        )
        for i in range(300)
    ]
    return make_raw_df(
        spark,
        [
            *lines,
            *(line | {"customer_id": 7} for line in lines[:150]),
            *[make_raw_line()] * 150,
        ],
    )


@pytest.fixture(scope="module")
def keywords(spark):
    return create_local_df(spark, [("KITE", "toys", 1)], SCHEMAS["product_keywords"])


def test_product_mix_is_aggregated_and_joined_without_shuffle(spark, raw, keywords):
    history = History.from_raw(raw, keywords)
    accounts, (totals_df,) = history.accounts, measures.product_mix(
        history, CUTOFFS, set(measures.PRODUCT_MIX)
    )
    left_df, right_df = (
        accounts.keep([totals_df.select(*measures.KEY, name)])
        for name in ("groups_bought", "in_top_group")
    )
    joined_df = accounts.join(left_df, right_df, "cutoff_no", "full")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        totals_df
    ) + get_executed_plan(joined_df)
    assert_same_rows(
        collect_records(joined_df),
        collect_records(left_df.join(right_df, measures.KEY, "full")),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_features_are_unchanged_when_account_exceeds_bucket_size(
    spark, raw, keywords, monkeypatch
):
    expected = collect_records(
        customer_features(History.from_raw(raw, keywords), CUTOFFS)
    )
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    history = History.from_raw(raw, keywords)
    assert history.parts[1].select("customer_id").distinct().collect() == [(7,)]
    assert_same_rows(collect_records(customer_features(history, CUTOFFS)), expected)


@pytest.mark.parametrize("bucket_rows", [200, buckets.ROWS_PER_BUCKET])
def test_orders_are_bucketed_without_splitting_multi_account_invoices(
    raw, monkeypatch, bucket_rows
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", bucket_rows)
    order_dfs = History.from_raw(raw).orders
    assert "Exchange" not in get_executed_plan(
        order_dfs[0].groupBy("customer_id").count()
    )
    expected_df = star.select_customer_orders(
        star.fact_invoice(staging.build_clean_lines(raw), hour="hour(min(invoice_ts))")
    )
    assert_same_rows(
        [order for df in order_dfs for order in collect_records(df)],
        collect_records(expected_df.select(order_dfs[0].columns)),
    )


def test_large_score_upsert_writes_monthly_partitions_without_rebalance(
    spark, raw, keywords, store, small_folder, monkeypatch
):
    monkeypatch.setattr(monitoring, "ROWS_PER_BUCKET", 100)
    history = History.from_raw(raw, keywords)
    with capture_writes() as written_dfs:
        scores_df = monitoring._upsert_scores(
            store, history, load_trees(spark, small_folder), CUTOFFS, DEFAULT_SETTINGS
        )
    assert "log_odds" in written_dfs[
        -1
    ].columns and "REBALANCE" not in get_executed_plan(written_dfs[-1])
    active_customers_df = (
        history.facts_before(CUTOFFS.days[0]).orders[0].select("customer_id").distinct()
    )
    assert_same_rows(
        collect_records(scores_df.select("customer_id")),
        collect_records(active_customers_df),
    )


def test_spend_is_aggregated_without_shuffle(raw):
    history = History.from_raw(raw)
    totals_df = measures.spend_totals(
        history.lines, history.accounts, CUTOFFS, set(measures.SPEND_TOTALS)
    )
    assert "Exchange" not in get_executed_plan(totals_df)
    agg_exprs = named_exprs(
        units="sum(quantity)",
        products_bought="count(DISTINCT stock_code)",
        cancel_invoices="bigint(NULL)",
    )
    expected_df = (
        history.lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )
    assert_same_rows(
        collect_records(totals_df.filter("cutoff_no = 1").select(expected_df.columns)),
        collect_records(expected_df),
    )


def test_leakage_audit_does_not_shuffle_by_customer(spark, keywords):
    boundary_lines = [
        make_raw_line("2", "2011-02-28 23:59", customer_id=8),
        make_raw_line("2", "2011-03-01 00:01", customer_id=9),
    ]
    audit_df = leakage_audit(
        make_raw_df(spark, [make_raw_line(), *boundary_lines]),
        keywords,
        ["recency_days"],
        CUTOFFS.days[0],
    )
    assert "hashpartitioning(customer_id" not in get_executed_plan(audit_df)
    assert audit_df.collect() == [("recency_days", 2, 0, 2)]


def test_labels_are_computed_and_materialized_without_shuffle_or_broadcast(raw):
    history = History.from_raw(raw)
    with patch.object(
        buckets, "materialize_bucketed", wraps=buckets.materialize_bucketed
    ) as materialize_spy:
        actual_df = labels.purchase_labels(history, CUTOFFS)
    assert "Exchange" not in get_executed_plan(
        materialize_spy.call_args.args[0]
    ) + get_executed_plan(actual_df.groupBy("customer_id").count())
    expected_df = labels.compute_binary_labels(
        star.fact_invoice(history.lines), CUTOFFS
    )
    assert_same_rows(
        collect_records(actual_df.select(expected_df.columns)),
        collect_records(expected_df),
    )


def test_invoice_rollup_of_stored_clean_lines_shuffles_only_when_skewed(
    raw, monkeypatch
):
    expected = collect_records(star.fact_invoice(staging.build_clean_lines(raw)))
    bucketed_df = star.fact_invoice(staging.stored_clean_lines(raw))
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    shuffled_df = star.fact_invoice(staging.stored_clean_lines(raw))
    assert "Exchange" not in get_executed_plan(
        bucketed_df
    ) and "Exchange" in get_executed_plan(shuffled_df)
    assert_same_rows(collect_records(bucketed_df), expected)
    assert_same_rows(collect_records(shuffled_df), expected)


def get_materialized_plans(query, spark, folder: str) -> str:
    """Run a query and return the concatenated plans of the intermediate tables it materializes."""
    with (
        capture_writes() as written_dfs,
        patch.object(
            buckets, "materialize_bucketed", wraps=buckets.materialize_bucketed
        ) as materialize_spy,
    ):
        query(spark, folder)
    return "".join(
        map(
            get_executed_plan,
            [*written_dfs, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )


def test_preprocess_apply_does_not_shuffle_by_customer_and_date(spark, small_folder):
    plans = get_materialized_plans(queries.preprocess_apply, spark, small_folder)
    assert "Exchange" in plans and not re.search(
        r"hashpartitioning\(customer_id#\w+, invoice_date", plans
    )


def test_preprocess_fit_reads_orders_with_bucketed_scans(spark, small_folder):
    plans = get_materialized_plans(queries.preprocess_fit, spark, small_folder)
    scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "invoice_amount" in line
    ]
    assert scans and all("Bucketed: true" in scan for scan in scans)
