"""Text quality classifier: a naive Bayes SVM (NBSVM) on binary word and word-shape n-gram features.

Word features distinguish topics and styles. Shape features, such as "uppercase with punctuation"
or "repeated word", detect low-quality text in words and languages absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillprint.llm.classifier import Classifier, ClassifierConfig, train
from tillprint.llm.tokens import SPACE, TextBuffer, run_start_mask, rolling_reduce
from tillprint.operators.sampling import splitmix64
from tillprint.runtime.parallel import register_pickle_by_value

WORD_WIDTHS = (1, 2)
SHAPE_WIDTHS = (1, 2, 3, 4, 6, 8)


def extract_word_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of lowercased word n-grams and word-shape n-grams.

    A shape encodes the character classes in a word and whether it repeats the previous word.
    """
    buffer = TextBuffer.of_characters(texts)
    words = buffer.lowered().words()
    hashes = words.hashes()
    is_repeat = ~(run_start_mask(hashes) | run_start_mask(words.windows(1)[0]))
    char_classes = np.bitwise_or.reduceat(buffer.classes(), words.starts) | SPACE
    shapes = splitmix64(2 * char_classes.astype(np.uint64) + is_repeat)
    for tokens, widths in ((hashes, WORD_WIDTHS), (shapes, SHAPE_WIDTHS)):
        for width in widths:
            text_idx, window_starts = words.windows(width)
            yield text_idx, splitmix64(
                rolling_reduce(tokens, width)[window_starts] + width
            )


def binary_tf(counts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Return a term frequency of 1 for every n-gram present, regardless of its count or the text length."""
    return np.ones(len(counts))


QUALITY_CONFIG = ClassifierConfig(
    extract_word_ngrams,
    binary_tf,
    unit_length=True,
    smoothing=1,
    min_evidence=3,
    cost=1,
)


def train_quality(
    documents: DataFrame, labels: DataFrame, config: ClassifierConfig = QUALITY_CONFIG
) -> Classifier:
    """Train a quality classifier from ``labels``, with columns ``doc_id`` and ``quality`` (1 for good, 0 for junk).

    ``config`` sets the training limits. See :func:`~tillprint.llm.classifier.train` for missing
    labels and duplicates, and :mod:`~tillprint.llm.corpus` for null, empty and duplicate documents.
    """
    return train(documents, labels.selectExpr("doc_id", "quality AS label"), config)


register_pickle_by_value(__name__)
