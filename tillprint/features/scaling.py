"""Feature preprocessing: log transform, clipping, imputation and standardisation."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import literal, named_exprs, quote_identifier
from tillprint.functions.vectors import feature_vector
from tillprint.operators.quantiles import quantiles
from tillprint.operators.reshape import melt
from tillprint.runtime.bounded import collect_bounded, create_local_df
from tillprint.sources.tables import SCHEMAS


def clipped_log1p(value: str) -> str:
    """Return the SQL for ln(1 + max(x, 0)), which compresses a heavy tail. Nulls are preserved."""
    return f"log1p(if({value} < 0, 0, {value}))"


@dataclass(frozen=True)
class FeatureScaler:
    """Preprocessing parameters for one feature. For a skewed feature, they apply after the log transform."""

    feature: str
    is_skewed: bool
    low: float = 0.0
    high: float = 0.0
    fill: float = 0.0
    mean: float = 0.0
    std: float = 1.0


class VectorScaler(tuple[FeatureScaler, ...]):
    """Element-wise preprocessing of an input vector, with one scaler per feature."""

    @classmethod
    def fit(
        cls, df: DataFrame, catalog: Catalog, tail_fraction: float = 0.01
    ) -> VectorScaler:
        """Fit all parameters on ``df`` alone, scanning it three times."""
        scalers = [FeatureScaler(entry.feature, entry.is_skewed) for entry in catalog]
        values_df = melt(df, map(quote_identifier, catalog.names)).selectExpr(
            "measure_no", f"{cls(scalers)._unscaled('value', 'measure_no')} AS value"
        )
        # Clipping both tails does not change the median, so all three quantiles can be computed together.
        quantiles_df = quantiles(
            values_df,
            ["measure_no"],
            low=tail_fraction,
            fill=0.5,
            high=1 - tail_fraction,
        )
        for i, _, low, fill, high in collect_bounded(quantiles_df, "clipping limits"):
            scalers[i] = replace(scalers[i], low=low, high=high, fill=fill, mean=low)
        clipped = cls(scalers)._clipped("value", "measure_no")
        moments_df = values_df.groupBy("measure_no").agg(
            *named_exprs(mean=f"avg({clipped})", std=f"stddev_pop({clipped})")
        )
        for i, mean, std in collect_bounded(moments_df, "feature moments"):
            if scalers[i].low < scalers[i].high:
                scalers[i] = replace(scalers[i], mean=mean, std=std or 1.0)
        return cls(scalers)

    @classmethod
    def load(cls, params_df: DataFrame, catalog: Catalog) -> VectorScaler:
        params_by_feature = {
            row.feature: row.asDict()
            for row in collect_bounded(params_df, "scaling parameters")
        }
        return cls(
            FeatureScaler(is_skewed=entry.is_skewed, **params_by_feature[entry.feature])
            for entry in catalog
            if entry.feature in params_by_feature
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = ((s.feature, s.low, s.high, s.fill, s.mean, s.std) for s in self)
        return create_local_df(spark, rows, SCHEMAS["saved_scaling"])

    @property
    def names(self) -> list[str]:
        return [scaler.feature for scaler in self]

    @property
    def vector(self) -> str:
        """The SQL expression for a row's preprocessed input vector, which contains no nulls."""
        unscaled = f"transform({feature_vector(self.names)}, (x, at) -> {self._unscaled('x', 'at')})"
        scaled = f"({self._clipped('x', 'at')} - {self._each('mean')}[at]) / {self._each('std')}[at]"
        return f"transform({unscaled}, (x, at) -> {scaled})"

    def _each(self, parameter: str) -> str:
        return literal([getattr(scaler, parameter) for scaler in self])

    def _unscaled(self, value: str, index: str) -> str:
        return (
            f"if({self._each('is_skewed')}[{index}], {clipped_log1p(value)}, {value})"
        )

    def _clipped(self, value: str, index: str) -> str:
        low, high, fill = (
            f"{self._each(parameter)}[{index}]" for parameter in ("low", "high", "fill")
        )
        return f"if({value} IS NULL, {fill}, least(greatest({value}, {low}), {high}))"
