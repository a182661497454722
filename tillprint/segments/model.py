"""A segmentation model that can be saved, loaded and applied to new customers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillprint.features.catalog import Catalog
from tillprint.features.scaling import VectorScaler
from tillprint.functions.expressions import literal
from tillprint.functions.vectors import squared_distance
from tillprint.runtime.bounded import collect_bounded, create_local_df
from tillprint.segments.clusterers import Clusterer, KMeans, GaussianMixture, PointBlock
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import SCHEMAS

_SCALING_TABLE = "models/segment_scaling"
_CENTRES_TABLE = "models/segment_centres"
MODEL_DOCUMENT_PATH = "models/segmentation.json"


def with_scaled_features(df: DataFrame, scaler: VectorScaler) -> DataFrame:
    """Add a ``point`` column containing each customer's scaled clustering features."""
    return df.selectExpr("*", f"{scaler.vector} AS point")


def _assign_nearest_centre(points_df: DataFrame, model: KMeans) -> DataFrame:
    squared_distances = f"transform({literal(model.centres)}, centre -> {squared_distance('point', 'centre')})"
    return points_df.selectExpr("*", f"{squared_distances} AS _squared").selectExpr(
        "* EXCEPT (_squared)",
        "int(array_position(_squared, array_min(_squared))) - 1 AS _position",
        "sqrt(array_min(_squared)) AS distance",
        "double(NULL) AS membership_prob",
    )


def _predict_component(model: GaussianMixture) -> Column:
    @F.arrow_udf("_position int, membership_prob double, log_density double")
    def predict(points: pa.Array) -> pa.Array:
        memberships, log_densities = model.posterior(PointBlock(points))
        columns = [
            memberships.argmax(axis=0).astype(np.int32),
            memberships.max(axis=0),
            log_densities,
        ]
        return pa.StructArray.from_arrays(
            columns, ["_position", "membership_prob", "log_density"]
        )

    return predict.asNondeterministic()("point")


@dataclass(frozen=True)
class Segmentation:
    """A fitted scaler and clustering model. ``names`` maps segment IDs to names, in the order of the centres."""

    scaling: VectorScaler
    model: Clusterer
    names: Mapping[int, str]

    def assign_points(self, points_df: DataFrame) -> DataFrame:
        """Add ``segment_id``, ``segment_name`` and ``membership_prob`` to a DataFrame with a ``point`` column.

        K-means also adds the ``distance`` to the centre, and a Gaussian mixture adds ``log_density``.
        """
        if isinstance(self.model, KMeans):
            assigned_df = _assign_nearest_centre(points_df, self.model)
        else:
            predictions_df = points_df.withColumn(
                "_found", _predict_component(self.model)
            )
            assigned_df = predictions_df.selectExpr("* EXCEPT (_found)", "_found.*")
        return assigned_df.selectExpr(
            "* EXCEPT (_position)",
            f"{literal(list(self.names))}[_position] AS segment_id",
            f"{literal(list(self.names.values()))}[_position] AS segment_name",
        )

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Scale the feature columns and assign segments with :meth:`assign_points`, without refitting."""
        return self.assign_points(with_scaled_features(customers_df, self.scaling))

    @classmethod
    def from_tables(
        cls, scaling_df: DataFrame, centres_df: DataFrame, catalog: Catalog
    ) -> Segmentation:
        """Build a k-means segmentation from its scaling and centre tables."""
        scaler = VectorScaler.load(scaling_df, catalog)
        rows = collect_bounded(centres_df, "segment centres")
        names = dict(sorted((row.segment_no, row.segment_name) for row in rows))
        coordinates = {(row.segment_no, row.feature): row.coordinate for row in rows}
        centres = np.array(
            [
                [coordinates[segment_no, feature] for feature in scaler.names]
                for segment_no in names
            ]
        )
        return cls(scaler, KMeans(centres), names)

    def centres_table(self, spark: SparkSession) -> DataFrame:
        records = (
            (segment_no, name, feature, float(coordinate))
            for (segment_no, name), centre in zip(
                self.names.items(), self.model.centres
            )
            for feature, coordinate in zip(self.scaling.names, centre)
        )
        rows = ((centre_id, *record) for centre_id, record in enumerate(records, 1))
        return create_local_df(spark, rows, SCHEMAS["saved_centres"])

    def save(self, store: OutputStore, **quality_metrics) -> None:
        """Save the model tables and a JSON metadata file that includes any given quality metrics."""
        store.write(_SCALING_TABLE, self.scaling.to_table(store.spark))
        store.write(_CENTRES_TABLE, self.centres_table(store.spark))
        method = "gmm" if isinstance(self.model, GaussianMixture) else "kmeans"
        metadata = {
            "method": method,
            "k": len(self.names),
            "features": self.scaling.names,
            "names": self.names,
        }
        metadata |= quality_metrics
        if isinstance(self.model, GaussianMixture):
            metadata["mixture"] = {
                name: values.tolist() for name, values in asdict(self.model).items()
            }
        store.write_json(MODEL_DOCUMENT_PATH, metadata)

    @classmethod
    def load(cls, store: OutputStore, catalog: Catalog) -> Segmentation:
        segmentation = cls.from_tables(
            store.read(_SCALING_TABLE), store.read(_CENTRES_TABLE), catalog
        )
        if mixture_params := store.read_json(MODEL_DOCUMENT_PATH).get("mixture"):
            model = GaussianMixture(
                **{name: np.array(values) for name, values in mixture_params.items()}
            )
            return cls(segmentation.scaling, model, segmentation.names)
        return segmentation
