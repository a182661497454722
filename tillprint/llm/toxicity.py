"""A toxicity classifier: a linear model over character n-grams scaled by naive Bayes log-count ratios.

Character n-grams catch inflected, compounded and misspelt insults. Any long text contains some of
these n-grams by chance, so features are length-normalised frequencies rather than binary indicators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillprint.llm.classifier import Classifier, ClassifierConfig, train
from tillprint.llm.corpus import exclude_documents
from tillprint.llm.tokens import DIGIT, LOWER, UPPER, TextBuffer
from tillprint.runtime.parallel import register_pickle_by_value

NGRAM_WIDTHS = range(3, 7)
THRESHOLD = 0.3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_character_ngrams(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes of lowercased, space-padded texts, treating non-alphanumerics as spaces."""
    buffer = TextBuffer.of_characters([text + b" " for text in texts])
    is_alnum = buffer.classes() & (LOWER | UPPER | DIGIT) != 0
    symbols = np.where(is_alnum, buffer.lowered().symbols, ord(" ")).astype(np.uint32)[
        :-1
    ]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(buffer.text_starts))
    hashes = symbols * _HASH_MULTIPLIER
    for width in range(2, NGRAM_WIDTHS.stop):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + symbols[width - 1 :]
        ) * _HASH_MULTIPLIER
        if width in NGRAM_WIDTHS:
            start_text_idx = text_idx[: len(hashes)]
            is_within_text = start_text_idx == text_idx[width - 1 :]
            yield start_text_idx[is_within_text], hashes[is_within_text]


def log_normalised_tf(counts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Return the log-scaled term frequency per 1,000 bytes, with length smoothing to dampen very short texts."""
    return 2 * np.log1p((1000 * counts / (n_bytes + 200)).astype(np.float32))


TOXICITY_CONFIG = ClassifierConfig(
    extract_character_ngrams,
    log_normalised_tf,
    unit_length=False,
    smoothing=4,
    min_evidence=10,
    cost=0.05,
)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: ClassifierConfig = TOXICITY_CONFIG
) -> Classifier:
    """Train a toxicity classifier from ``labels``, which has the columns ``doc_id`` and ``toxic`` (1 or 0).

    ``config`` sets the training limits. See :func:`~tillprint.llm.classifier.train` for missing
    labels and duplicates, and :mod:`~tillprint.llm.corpus` for null, empty and repeated documents.
    """
    return train(documents, labels.selectExpr("doc_id", "toxic AS label"), config)


def drop_toxic(
    documents: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        documents, model.score(documents).filter(f"score >= {threshold}")
    )


register_pickle_by_value(__name__)
