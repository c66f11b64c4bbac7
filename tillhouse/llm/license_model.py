"""Training for the license classifier: logistic regression on a paragraph's unigrams and bigrams.

The training set is small by design, so fitting runs in NumPy. Inference on a corpus runs entirely
in Spark; see :mod:`tillhouse.llm.licenses`.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import regex

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Uninformative on their own, so used as features only in a bigram with a non-stop word.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with".split()
)

_TRAINING_STEPS = 150
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.25, 4, 33)


class LicenseModel(NamedTuple):
    """Parameters of a fitted license classifier.

    A paragraph's logits are ``bias`` plus the ``weights`` of its distinct n-grams. Their softmax
    gives the calibrated probability of each of the ``labels``. A license family predicted with a
    probability below ``least_probability`` is treated as unknown.
    """

    labels: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    least_probability: float


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase words without punctuation, normalizing "licence" to "license"."""
    return regex.findall(WORD_PATTERN, text.lower().replace("licence", "license"))


def extract_bigrams(text: str) -> list[str]:
    """Return the distinct word bigrams in ``text``."""
    return list(dict.fromkeys(map(" ".join, pairwise(tokenize_words(text)))))


def fit(
    examples: Iterable[tuple[str | None, str | None]],
    max_examples: int = 20_000,
    max_features: int = 4096,
    target_precision: float = 0.99,
) -> LicenseModel:
    """Fit the classifier on (paragraph, label) pairs, sampling up to ``max_examples`` by hash.

    The ``max_features`` most frequent n-grams are used as features. A fifth of the texts is held
    out to calibrate the probabilities by temperature scaling, and to find the lowest probability
    threshold (at least 0.5) that achieves ``target_precision``. Pairs with a null are skipped.
    """
    hashed_examples = (
        (zlib.crc32(text.encode()), text, label)
        for text, label in examples
        if text and label
    )
    sample = heapq.nsmallest(max_examples, hashed_examples)
    is_held_out = np.array([digest % 5 == 0 for digest, _, _ in sample])
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("there are too few examples to fit and to calibrate")
    labels, targets = np.unique([label for _, _, label in sample], return_inverse=True)
    ngrams = [_extract_ngrams(text) for _, text, _ in sample]
    ngram_counts = Counter(
        ngram for row in np.flatnonzero(~is_held_out) for ngram in ngrams[row]
    )
    features = [
        ngram for ngram, count in ngram_counts.most_common(max_features) if count > 1
    ]

    train_matrix, val_matrix = (
        _DesignMatrix([ngrams[row] for row in np.flatnonzero(mask)], features)
        for mask in (~is_held_out, is_held_out)
    )
    weights = _fit_adagrad(train_matrix, targets[~is_held_out], len(labels))
    logits = val_matrix.scores(weights)
    val_targets = targets[is_held_out]
    temperature = min(_TEMPERATURES, key=lambda t: _log_loss(logits / t, val_targets))
    threshold = _find_probability_threshold(
        _softmax(logits / temperature), val_targets, target_precision
    )
    bias, *feature_weights = (weights / temperature).round(3).tolist()
    return LicenseModel(
        labels.tolist(), bias, dict(zip(features, feature_weights)), threshold
    )


class _DesignMatrix:
    """A sparse binary matrix of examples by features. Feature 0 is the bias term."""

    def __init__(self, examples: list[list[str]], features: list[str]):
        feature_index = {ngram: index for index, ngram in enumerate(features, 1)}
        active_features = [
            [0, *(feature_index[g] for g in ngrams if g in feature_index)]
            for ngrams in examples
        ]
        self.n_features = len(features) + 1
        self._columns = np.concatenate(active_features)
        self._rows = np.repeat(
            np.arange(len(active_features)), list(map(len, active_features))
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self._rows, w[self._columns]) for w in weights.T]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self._columns, e[self._rows], self.n_features) for e in errors.T
        ]
        return np.column_stack(sums) / len(errors)


def _extract_ngrams(text: str) -> list[str]:
    ngrams = dict.fromkeys([*tokenize_words(text), *extract_bigrams(text)])
    return [ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())]


def _fit_adagrad(
    design_matrix: _DesignMatrix, targets: np.ndarray, n_labels: int
) -> np.ndarray:
    """Minimize the L2-regularized log loss with AdaGrad, which handles rare features well."""
    weights, squared_grad_sum = np.zeros((2, design_matrix.n_features, n_labels))
    for _ in range(_TRAINING_STEPS):
        errors = _softmax(design_matrix.scores(weights)) - np.eye(n_labels)[targets]
        gradient = design_matrix.gradient(errors) + _WEIGHT_DECAY * weights
        squared_grad_sum += gradient**2
        weights -= gradient / (np.sqrt(squared_grad_sum) + 1e-3)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return -np.log(_softmax(logits)[np.arange(len(targets)), targets] + 1e-12).mean()


def _find_probability_threshold(
    probabilities: np.ndarray, targets: np.ndarray, target_precision: float
) -> float:
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == targets)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= target_precision * np.arange(
        1, len(targets) + 1
    )
    return max(
        0.5,
        float(
            probabilities.max(axis=1)[confidence_order][meets_precision].min(initial=1)
        ),
    )
