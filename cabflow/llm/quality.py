"""Text quality by a linear classifier on naive-Bayes-scaled n-gram indicators.

Each n-gram's indicator is scaled by the log-ratio of its counts in good and
poor texts; a linear hinge-loss model is fitted on them by dual coordinate
descent. Margins of texts that the model has not seen give the probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import with_text_columns
from .features import FEATURE_BITS, shape_features
from .labelled import MAX_TRAINING_ROWS, labelled_features
from .tokens import SPACED, pieces

KEEP_AT = 0.7


@dataclass
class LinearModel:
    """Margin = sum of the weights of a text's features + bias; probability = logistic(slope * margin + shift)."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum() for x in features]) + self.bias if features else np.empty(0)

    def probabilities(self, features: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features) + self.shift, -30, 30)))


def _fit_margin(features: list[np.ndarray], good: np.ndarray, cost: float, passes: int) -> LinearModel:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for x, k in zip(features, good.astype(int)):
        counts[k][x] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [ratios[x] for x in features]
    norms = [v @ v + 1 for v in scaled]
    signs = np.where(good, 1.0, -1.0)
    weights, bias, dual = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(len(features))
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            slack = signs[i] * (scaled[i] @ weights[features[i]] + bias) - 1
            step = min(max(dual[i] - slack / norms[i], 0.0), cost) - dual[i]
            if step:
                weights[features[i]] += step * signs[i] * scaled[i]
                bias += step * signs[i]
                dual[i] += step
    return LinearModel(weights * ratios, bias)


def _fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, with targets drawn in from 0 and 1."""
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    design = np.stack([margins, np.ones(len(margins))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, design.T @ (p - target) + 1e-3 * (at - [1, 0])), -2, 2)
    return float(max(at[0], 1e-3)), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS, cost: float = 0.01, passes: int = 10, folds: int = 3) -> LinearModel:
    """Fit on at most ``max_rows`` labelled texts, label 1 meaning good.

    With labels of one kind only, or none, every text gets their smoothed
    share of good ones, (good + 1) / (all + 2).
    """
    features, values = labelled_features(docs, labels, label, shape_features, SPACED, max_rows)
    good = values == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return LinearModel(np.zeros(1 << FEATURE_BITS), shift=float(np.log(share / (1 - share))))
    model = _fit_margin(features, good, cost, passes)
    margins, part = np.zeros(len(good)), np.arange(len(good)) % folds
    for k in range(folds):
        seen, new = np.flatnonzero(part != k), np.flatnonzero(part == k)
        if len(new):
            margins[new] = _fit_margin([features[i] for i in seen], good[seen], cost, passes).margins([features[i] for i in new])
    model.slope, model.shift = _fit_logistic(margins, good)
    return model


def score_quality(docs: DataFrame, model: LinearModel, keep_at: float = KEEP_AT, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``keep_at`` on).

    Reads each whole text and nothing else. A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias, model.slope, model.shift))

    def score(texts: pa.Array) -> list[pa.Array]:
        own = LinearModel(*shared.value)
        found = [own.probabilities(shape_features(words)) for _, words in pieces(texts, SPACED)]
        values = np.concatenate(found)
        return [pa.array(values), pa.array((values >= keep_at).astype(np.int32))]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return with_text_columns(docs, score, fields, drop=drop)


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from training: crc32 of its id as text leaves 2 modulo 4. False for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
