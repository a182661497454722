"""Job settings and their default values."""

from __future__ import annotations

import datetime as dt
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace


@dataclass(frozen=True)
class Schedule:
    """Cutoff dates, lookback window and prediction horizon for the models."""

    first_train_cutoff: dt.date = dt.date(2010, 6, 1)
    last_train_cutoff: dt.date = dt.date(2011, 3, 1)
    valid_cutoff: dt.date = dt.date(2011, 6, 1)
    test_cutoff: dt.date = dt.date(2011, 9, 1)
    horizon_days: int = 90
    active_days: int = 365
    peak_months: Sequence[int] = (9, 10, 11)

    def month_starts(self, end_date: dt.date) -> list[dt.date]:
        """Return the month start dates from the first training cutoff to ``end_date``, inclusive."""
        start_date = self.first_train_cutoff
        days = (
            start_date + dt.timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        return [day for day in days if day.day == 1]

    @property
    def splits(self) -> dict[dt.date, str]:
        """Map each cutoff to its split: monthly training cutoffs, one validation cutoff and one test cutoff."""
        train_splits = dict.fromkeys(self.month_starts(self.last_train_cutoff), "train")
        return {**train_splits, self.valid_cutoff: "valid", self.test_cutoff: "test"}

    def peak_share(self, cutoff: dt.date) -> float:
        """Return the fraction of the cutoff's label window that falls in the peak months."""
        label_window = (
            cutoff + dt.timedelta(offset) for offset in range(self.horizon_days)
        )
        return (
            sum(day.month in self.peak_months for day in label_window)
            / self.horizon_days
        )


@dataclass(frozen=True)
class SegmentSettings:
    """Segmentation training settings. ``method`` is 'kmeans', 'gmm', or 'auto' to select by quality metrics."""

    method: str = "kmeans"
    k: int = 5
    names: Mapping[int, str] = field(default_factory=dict)
    kmeans_starts: int = 20
    mixture_starts: int = 3
    # A run converges when an iteration's improvement per customer falls below the tolerance: in squared
    # distance for k-means, in log-likelihood for mixtures. Runs that hit max_passes first are reported.
    kmeans_tolerance: float = 1e-4
    mixture_tolerance: float = 1e-3
    max_passes: int = 500
    candidate_ks: Sequence[int] = (2, 3, 4, 5, 6, 7, 8)
    resamples: int = 20
    min_k: int = 3
    min_stability: float = 0.75
    min_share: float = 0.03
    # Error tolerances for the sampled estimates, which determine their sample sizes.
    silhouette_error: float = 0.02
    sparse_share_error: float = 0.03
    # The neighbour search stops when an iteration reduces core distances by less than this fraction.
    core_distance_error: float = 1e-4


@dataclass(frozen=True)
class PropensitySettings:
    """Hyperparameters and model selection criteria for the purchase propensity models."""

    inverse_penalties: Sequence[float] = (0.01, 0.1, 1.0)
    max_leaves: Sequence[int] = (15, 31, 63)
    min_leaf_rows: Sequence[int] = (50, 200)
    learning_rate: float = 0.03
    drawn_share: float = 0.8
    max_trees: int = 5000
    # Early stopping: boosting ends after this many consecutive trees fail to improve validation log loss.
    patience: int = 20
    min_auc_gain_for_trees: float = 0.005
    min_brier_gain: float = 0.002
    calibration_folds: int = 5
    bootstrap_resamples: int = 500
    permutation_repeats: int = 5
    saved_model_threshold: float = 0.34


@dataclass(frozen=True)
class TargetSettings:
    """Selection criteria for the contact list. If ``segments`` is unset, all segments are included."""

    segments: Sequence[str] | None = None
    min_decile: int = 4
    max_decile: int = 8
    min_spend_percentile: float = 0.0
    holdout_share: float = 0.1


@dataclass(frozen=True)
class Settings:
    seed: int = 42
    schedule: Schedule = Schedule()
    segments: SegmentSettings = field(default_factory=SegmentSettings)
    propensity: PropensitySettings = PropensitySettings()
    targets: TargetSettings = TargetSettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Override the defaults with values from a TOML document that has one section per settings group."""
        return _apply_overrides(cls(), tomllib.loads(text))


def _apply_overrides(settings, overrides: Mapping):
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(settings)}
    )
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
    updates = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        updates[name] = (
            _apply_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(settings, **updates)


DEFAULT_SETTINGS = Settings()
