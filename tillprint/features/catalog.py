"""Feature catalog: the order, family, display label and preprocessing flags of each model input."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillprint.functions.expressions import literal
from tillprint.runtime.bounded import collect_bounded

CALENDAR_FAMILY = "Calendar"


@dataclass(frozen=True)
class Feature:
    feature: str
    feature_no: int
    family: str
    label: str
    display_kind: str
    profile_layer: str
    is_skewed: bool
    for_segments: bool


class Catalog(tuple[Feature, ...]):
    """An immutable sequence of features sorted by ``feature_no``."""

    def __new__(cls, features: Iterable[Feature]):
        return super().__new__(
            cls, sorted(features, key=lambda entry: entry.feature_no)
        )

    @classmethod
    def load(cls, catalog_df: DataFrame) -> Catalog:
        return cls(
            Feature(**row.asDict())
            for row in collect_bounded(catalog_df, "the feature catalog")
        )

    @property
    def names(self) -> list[str]:
        return [entry.feature for entry in self]

    @property
    def behavioural(self) -> Catalog:
        """The customer behaviour features, excluding calendar features."""
        return Catalog(entry for entry in self if entry.family != CALENDAR_FAMILY)

    @property
    def for_segments(self) -> Catalog:
        return Catalog(entry for entry in self if entry.for_segments)

    @property
    def skewed(self) -> Catalog:
        return Catalog(entry for entry in self if entry.is_skewed)

    @property
    def displayed(self) -> Catalog:
        return Catalog(entry for entry in self if entry.profile_layer)

    @property
    def families(self) -> dict[str, list[str]]:
        names_by_family: dict[str, list[str]] = {}
        for entry in self:
            names_by_family.setdefault(entry.family, []).append(entry.feature)
        return names_by_family

    def lookup(self, attribute: str, index_col: str = "measure_no") -> str:
        """Return a SQL expression that looks up a feature attribute by zero-based catalog index."""
        values = literal([getattr(entry, attribute) for entry in self])
        return f"cast({values} AS array<string>)[{index_col}] AS {attribute}"
