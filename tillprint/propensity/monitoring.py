"""Score customers monthly and monitor model performance as labels become available."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillprint.evaluation import curves
from tillprint.features.customer import MODEL_INPUTS, customer_features
from tillprint.features.frames import ROW_KEY
from tillprint.features.history import Cutoffs, History
from tillprint.features.labels import LABEL, materialize_binary_labels
from tillprint.functions.expressions import is_in, literal, named_exprs, sigmoid
from tillprint.operators.buckets import ROWS_PER_BUCKET
from tillprint.propensity.trees import TreeEnsemble
from tillprint.runtime.parallel import run_concurrently
from tillprint.runtime.scratch import materialize
from tillprint.settings import DEFAULT_SETTINGS, Settings
from tillprint.sources.store import OutputStore

HISTORY_TABLE = "score_history"
MONITOR_TABLE = "score_monitor"


def _upsert_scores(
    store: OutputStore,
    history: History,
    trees: TreeEnsemble,
    cutoffs: Cutoffs,
    settings: Settings,
) -> DataFrame:
    """Score the cutoffs up to today and overwrite their stored scores, preserving all other cutoffs."""
    cutoff_filter = is_in(
        "cutoff_date", (day for day in cutoffs.days if day <= history.today)
    )
    probability_expr = sigmoid("log_odds")
    threshold = literal(settings.propensity.saved_model_threshold)
    scores_df = (
        customer_features(history, cutoffs, MODEL_INPUTS, settings.schedule)
        .filter(cutoff_filter)
        .select(*ROW_KEY, trees.log_odds().alias("log_odds"))
        .select(
            "*",
            *named_exprs(
                propensity_90d=f"round({probability_expr}, 4)",
                predicted_buyer=f"int({probability_expr} >= {threshold})",
            ),
        )
    )
    if store.has(HISTORY_TABLE):
        scores_df = scores_df.unionByName(
            store.read(HISTORY_TABLE).filter(f"NOT {cutoff_filter}")
        )
    # Repartition by month when the input is small to avoid writing many small files.
    should_repartition = history.lines.count() <= ROWS_PER_BUCKET
    return store.write(
        HISTORY_TABLE, scores_df, "cutoff_date", should_repartition
    ).filter(cutoff_filter)


def monitor_scores(
    store: OutputStore,
    history: History,
    trees: TreeEnsemble,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write every active customer's score at each month start, and one row of metrics per month.

    Ranking and calibration metrics are null until the data covers the month's full label window.
    """
    schedule = settings.schedule
    group_cols = ["cutoff_date"]
    cutoffs = Cutoffs(
        schedule.month_starts(max(history.today, schedule.last_train_cutoff))
    )
    scores_df, labels_df = run_concurrently(
        store.spark,
        lambda: _upsert_scores(store, history, trees, cutoffs, settings),
        lambda: materialize_binary_labels(history, cutoffs, schedule),
    )
    is_window_complete = (
        f"date_add(cutoff_date, {schedule.horizon_days}) <= {literal(history.today)}"
    )
    labelled_df = scores_df.filter(is_window_complete).join(labels_df, ROW_KEY)
    labelled_df = materialize(
        labelled_df.selectExpr(*ROW_KEY, "propensity_90d AS score", LABEL)
    )
    metrics_df, top_precision_df = run_concurrently(
        store.spark,
        lambda: curves.compute_metrics(
            curves.score_curve(labelled_df, group_cols),
            group_cols,
            "prevalence",
            "roc_auc",
            "brier",
            "ece",
        ),
        lambda: curves.precision_at_top(labelled_df, group_cols),
    )
    monthly_summary_df = scores_df.groupBy(*group_cols).agg(
        *named_exprs(
            n_customers="count(*)",
            mean_predicted="avg(propensity_90d)",
            share_flagged="avg(predicted_buyer)",
            window_complete=is_window_complete,
        )
    )
    monitor_df = monthly_summary_df.join(metrics_df, group_cols, "left").join(
        top_precision_df, group_cols, "left"
    )
    output_cols = [
        *monthly_summary_df.columns,
        "prevalence",
        "roc_auc",
        "precision_at_top20",
        "brier",
        "ece",
    ]
    return store.write(MONITOR_TABLE, monitor_df.select(*output_cols))
