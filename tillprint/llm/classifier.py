"""Linear text classifiers on n-gram features scaled by naive Bayes log-count ratios.

Implements NBSVM (Wang and Manning, 2012). The ratios are computed across the cluster from all
labelled texts, and the linear model is fitted on a bounded sample. Margins are calibrated to
probabilities by Platt scaling, using folds held out from both the ratios and the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tillprint.functions.expressions import literal, named_exprs
from tillprint.llm.corpus import select_texts
from tillprint.llm.counting import Batches, count_slots, with_memory_release
from tillprint.llm.linear import SparseRows, fit_linear_svm, fit_platt_scaling, sigmoid
from tillprint.llm.tokens import to_byte_strings, run_start_mask, iter_text_blocks
from tillprint.operators.joins import join_low_skew
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

FOLDS = 3

# Fixed-point scale. Values are summed as integers so that totals do not depend on row order.
_UNITS = 256

# Maps a list of texts to pairs of parallel arrays: text indices and n-gram hashes.
Ngrams = Callable[[list[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature extraction and training settings for a classifier."""

    ngrams: Ngrams
    #: Computes a feature's unscaled value from its n-gram count and the text length in bytes.
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]
    #: Whether to normalise feature vectors to unit length, so that n-gram proportions matter rather than counts.
    unit_length: bool
    #: Additive smoothing applied to each feature's total before computing the ratio.
    smoothing: float
    #: Feature selection threshold: the minimum G statistic for a feature's association with the label.
    min_evidence: float
    #: The weight of the hinge loss (the SVM's C parameter).
    cost: float
    #: N-grams are hashed to ``2 ** slot_bits`` features.
    slot_bits: int = 20
    #: Maximum rows and bytes of text in the linear model's training sample. Each label may use up to half.
    sample_rows: int = 20_000
    sample_bytes: int = 32 << 20
    seed: int = 42

    def features(
        self, column: pa.Array, feature_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Extract the unscaled features of each text, optionally restricted to ``feature_mask``."""
        texts, keys = to_byte_strings(column), []
        key_dtype = np.min_scalar_type(len(texts) << self.slot_bits)
        for text_idx, hashes in self.ngrams(texts):
            slots = (hashes >> (8 * hashes.itemsize - self.slot_bits)).astype(key_dtype)
            selected = (
                slice(None)
                if feature_mask is None
                else np.flatnonzero(feature_mask[slots])
            )
            keys.append(
                (text_idx[selected].astype(key_dtype) << self.slot_bits)
                | slots[selected]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts].astype(np.int64)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << self.slot_bits)
        values = self.value(counts, np.repeat([*map(len, texts)], np.diff(bounds)))
        return SparseRows(
            bounds, keys & ((1 << self.slot_bits) - 1), values.astype(np.float32)
        )

    def log_count_ratios(self, totals: np.ndarray) -> np.ndarray:
        """Compute ``log(frequency in label 1 / frequency in label 0)`` from each feature's per-label totals.

        Smoothing is split between the labels in proportion to their totals over all features.
        Features whose G statistic is below ``min_evidence`` get a ratio of 0.
        """
        label_shares = (totals.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
        nonzero_slots = np.flatnonzero(totals.any(axis=0))
        observed = totals[:, nonzero_slots]
        g_statistic = 2 * (
            observed
            * np.log(
                np.maximum(observed, 1e-12) / (label_shares * observed.sum(axis=0))
            )
        ).sum(axis=0)
        log_counts = np.log(observed / label_shares + self.smoothing)
        ratios = np.zeros(totals.shape[1])
        ratios[nonzero_slots] = np.where(
            g_statistic >= self.min_evidence, log_counts[1] - log_counts[0], 0
        )
        return ratios


@dataclass(frozen=True)
class Classifier:
    """A fitted model whose size is fixed by its configuration. ``weights`` and ``bias`` produce log-odds."""

    design: ClassifierConfig
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the probability of label 1 given only its full text.

        Texts with no known n-grams, including null and empty ones, are scored by the bias alone.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )
        config = self.design

        def score_batches(batches: Batches) -> Batches:
            ratios, weights, bias = broadcast_model.value
            feature_mask = ratios != 0
            for block in iter_text_blocks(batches):
                features = config.features(block["text"], feature_mask).scaled(
                    ratios, config.unit_length
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "score": sigmoid(features.times(weights) + bias),
                    }
                )

        return select_texts(documents).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def _build_examples(documents: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    examples = (
        join_low_skew(select_texts(documents), valid_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )
    sampling_columns = named_exprs(
        draw=uniform_expr(seed, "text"),
        fold=f"pmod(xxhash64({seed + 1}, text), {FOLDS})",
    )
    return materialize(examples.select("*", *sampling_columns))


def _sample_examples(examples: DataFrame, rates: list[float]) -> DataFrame:
    return examples.filter(f"draw < {literal(rates)}[label]")


def _compute_sampling_rates(
    examples: DataFrame, config: ClassifierConfig
) -> tuple[list[float], set[int]]:
    """Return per-label sampling rates verified to fit the size limits, and the labels present in the sample."""
    rates = [1.0, 1.0]
    usage_expr = f"2 * greatest(count(*) / {config.sample_rows}, sum(octet_length(text)) / {config.sample_bytes})"
    while True:
        usage = dict(
            _sample_examples(examples, rates)
            .groupBy("label")
            .agg(*named_exprs(filled=usage_expr))
            .collect()
        )
        if max(usage.values(), default=0) <= 1:
            return rates, set(usage)
        rates = [
            rate * 0.95 / usage[label] if usage.get(label, 0) > 1 else rate
            for label, rate in enumerate(rates)
        ]


def _compute_log_count_ratios(
    examples: DataFrame, config: ClassifierConfig
) -> np.ndarray:
    """Return one row of log-count ratios per held-out fold, plus a final row computed from all examples."""

    def extract_slots(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features = config.features(block["text"])
        fold_label_idx = np.repeat(
            2 * block["fold"].to_numpy() + block["label"].to_numpy(),
            np.diff(features.bounds),
        )
        return (fold_label_idx << config.slot_bits) | features.columns, np.ceil(
            features.values * _UNITS
        ).astype(np.int64)

    totals = count_slots(
        examples, extract_slots, 2 * FOLDS << config.slot_bits
    ).reshape(FOLDS, 2, -1)
    train_totals = (
        (totals.sum(axis=0) - held_out) / _UNITS for held_out in (*totals, 0)
    )
    return np.array(
        [
            config.log_count_ratios(split_totals).astype(np.float32)
            for split_totals in train_totals
        ]
    )


def _fit_fold_models(
    sample: DataFrame, config: ClassifierConfig, ratios: np.ndarray
) -> list[Row]:
    """Fit one model per row of ``ratios``, each in its own task, and return them with their held-out margins."""
    broadcast_ratios = sample.sparkSession.sparkContext.broadcast(ratios)

    @with_memory_release
    def fit_fold(batches: Batches) -> Batches:
        features, metadata, feature_masks = [], [], broadcast_ratios.value != 0
        for block in iter_text_blocks(batches):
            held_out = block["left_out"][0].as_py()
            fold_ratios = broadcast_ratios.value[held_out]
            features += (
                config.features(block["text"], feature_masks[held_out])
                .scaled(fold_ratios, config.unit_length)
                .one_by_one()
            )
            metadata += zip(
                *(block[name].to_pylist() for name in ("label", "draw", "fold"))
            )
        labels, draws, folds = map(np.array, zip(*metadata))
        # Sort so that the training order depends only on the texts.
        order = np.lexsort([labels, draws])
        is_train = folds[order] != held_out
        train_idx = order[is_train]
        val_idx = order[~is_train]
        signs = (2 * labels[train_idx] - 1).tolist()
        weights, bias = fit_linear_svm(
            [features[i] for i in train_idx],
            signs,
            config.cost,
            len(fold_ratios),
            config.seed,
        )
        margins = np.array(
            [weights[features[i][0]] @ features[i][1] + bias for i in val_idx]
        )
        result = (
            held_out,
            weights[feature_masks[held_out]].tobytes(),
            bias,
            margins,
            labels[val_idx],
        )
        yield pa.record_batch(
            [[value] for value in result],
            ["left_out", "weights", "bias", "margins", "labels"],
        )

    replicated = sample.selectExpr(
        "*", f"explode(sequence(0, {FOLDS})) AS left_out"
    ).repartitionById(FOLDS + 1, "left_out")
    schema = "left_out bigint, weights binary, bias double, margins array<double>, labels array<bigint>"
    models = sorted(
        replicated.groupBy("left_out").applyInArrow(fit_fold, schema).collect()
    )
    broadcast_ratios.unpersist()
    return models


@cleans_up_scratch
def train(
    documents: DataFrame, labels: DataFrame, config: ClassifierConfig
) -> Classifier:
    """Train a classifier on the documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null and other labels are ignored, and examples are deduplicated by text and label.
    If only label 1 is present, every score is 1. If label 1 is absent, every score is 0.
    """
    examples = _build_examples(documents, labels, config.seed)
    rates, observed_labels = _compute_sampling_rates(examples, config)
    if len(observed_labels) < 2:
        zeros = np.zeros(1 << config.slot_bits)
        return Classifier(
            config, zeros, zeros, np.inf if 1 in observed_labels else -np.inf
        )
    ratios = _compute_log_count_ratios(examples, config)
    *fold_models, final_model = _fit_fold_models(
        _sample_examples(examples, rates), config, ratios
    )
    margins, val_labels = (
        np.array([value for model in fold_models for value in model[name]])
        for name in ("margins", "labels")
    )
    slope, intercept = fit_platt_scaling(
        margins, val_labels, 1 / np.array(rates)[val_labels]
    )
    weights = np.zeros_like(ratios[-1])
    weights[ratios[-1] != 0] = slope * np.frombuffer(final_model.weights)
    return Classifier(
        config, ratios[-1].copy(), weights, slope * final_model.bias + intercept
    )


register_pickle_by_value(__name__)
