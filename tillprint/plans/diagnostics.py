"""Optional final training step that runs diagnostics on the new propensity and segmentation models."""

from __future__ import annotations

from tillprint.explain.importance import explanation_agreement
from tillprint.explain.permutation import permutation_importance
from tillprint.operators.blocks import BlockDataset
from tillprint.plans.steps import Run, Step
from tillprint.propensity.boosting import BoostedTrees, calendar_ablation
from tillprint.propensity.jobs import METRICS
from tillprint.propensity.model import TREES, PropensityModel
from tillprint.segments import description
from tillprint.segments.hierarchy import density_clusters, density_summary
from tillprint.segments.model import Segmentation

_EXPLANATION_AGREEMENT_TABLE = "diagnostics/explanation_agreement"
_PERMUTATION_IMPORTANCE_TABLE = "diagnostics/permutation_importance"


def diagnose_models(run: Run) -> None:
    """Compute the diagnostics that are too slow for every run and write them under ``diagnostics/``."""
    store = run.store
    settings = run.settings
    catalog = run.catalog()
    model_df = store.read("model_frame")
    model = PropensityModel.load(store)
    best_params = next(
        row for row in store.read_json(METRICS)["grids"][TREES] if row["chosen"]
    )
    boosted_trees = BoostedTrees(
        best_params["max_leaves"], best_params["min_leaf_rows"], model.trees
    )
    segmentation = Segmentation.load(store, catalog)
    assignments_df = segmentation.assign(store.read("current_snapshot"))
    blocks = BlockDataset(
        assignments_df.selectExpr("customer_id", "segment_id", "point"), "customer_id"
    )

    validation_df = model_df.filter("split = 'valid'")
    written_tables = store.write_all(
        {
            _PERMUTATION_IMPORTANCE_TABLE: lambda: permutation_importance(
                validation_df, model.trees, catalog, settings
            ),
            "diagnostics/calendar_ablation": lambda: calendar_ablation(
                model_df, catalog, boosted_trees, settings
            ),
            "diagnostics/segment_projection": lambda: description.projection(blocks),
            "diagnostics/density_clusters": lambda: density_summary(
                density_clusters(blocks.rows, settings)
            ),
        }
    )
    store.write(
        _EXPLANATION_AGREEMENT_TABLE,
        explanation_agreement(
            store.read("feature_importance"),
            written_tables[_PERMUTATION_IMPORTANCE_TABLE],
            model.linear,
        ),
    )


DIAGNOSTIC_STEP = Step(
    "diagnose_models", diagnose_models, [_EXPLANATION_AGREEMENT_TABLE]
)
