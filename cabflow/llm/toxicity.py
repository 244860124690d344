"""Severity of toxic language by cumulative-link ordinal regression.

One weight per text feature serves all thresholds between neighbouring
grades: P(grade > k) = logistic(weights . features - threshold k). Texts get
the expected grade.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .columns import with_text_columns
from .features import FEATURE_BITS, word_features
from .labelled import MAX_TRAINING_ROWS, labelled_features
from .tokens import LETTERS_AND_DIGITS, pieces

TOXIC_AT = 0.35


@dataclass
class OrdinalModel:
    """``thresholds`` rise from each grade to the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: list[np.ndarray]) -> np.ndarray:
        """Probability of a grade above 0, above 1 and so on; one row per text."""
        level = np.array([self.weights[x].sum() for x in features]) if features else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(level[:, None] - self.thresholds[None, :], -30, 30)))


def _log_odds(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per feature: log-ratio of its share among toxic and other texts, and the number of toxic texts with it."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for x, k in zip(features, toxic.astype(int)):
        counts[k][x] += 1
    shares = (counts + 0.5) / (np.array([(~toxic).sum(), toxic.sum()])[:, None] + 1)
    return np.log(shares[1] / shares[0]), counts


def grade(features: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Severity grades from yes/no labels: 0 for clean texts, 1 to ``grades`` for toxic ones.

    Toxic texts are ranked by how many features typical of toxic texts they
    hold and cut into equal parts.
    """
    odds, counts = _log_odds(features, toxic)
    typical = (odds > 3) & (counts[1] >= 3)
    marks = np.array([typical[x].sum() for x in features])
    cuts = np.quantile(marks[toxic], np.arange(1, grades) / grades)
    return np.where(toxic, 1 + np.searchsorted(cuts, marks, "left"), 0)


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, most_features: int = 1000, steps: int = 150, penalty: float = 0.0005) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by gradient steps of adapted size.

    The features whose share differs most between grade 0 and the rest take
    part: at most ``most_features``, and no more than toxic texts, but for 50. A grade without rows keeps a threshold beyond its neighbours.
    """
    odds, counts = _log_odds(features, grades > 0)
    worth = np.where(counts.sum(0) >= 3, np.abs(odds) * np.sqrt(counts.sum(0)), 0)
    used = np.argsort(-worth, kind="stable")[: min(most_features, max(50, int((grades > 0).sum())))]
    used = used[worth[used] > 0]
    place = np.full(1 << FEATURE_BITS, -1)
    place[used] = np.arange(len(used))
    kept = [place[x][place[x] >= 0] for x in features]
    column = np.concatenate(kept)
    row = np.repeat(np.arange(len(kept)), [len(x) for x in kept])
    higher = grades[:, None] > np.arange(n_grades)[None, :]
    weights = np.zeros(len(used))
    first = np.log((np.cumsum(np.bincount(grades, minlength=n_grades + 1))[:-1] + 1) / (len(grades) - np.cumsum(np.bincount(grades, minlength=n_grades + 1))[:-1] + 1))
    gaps = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    speed_w, speed_g = np.full(len(used), 1e-8), np.full(n_grades, 1e-8)

    def thresholds(g: np.ndarray) -> np.ndarray:
        return g[0] + np.concatenate([[0], np.cumsum(np.exp(g[1:]))])

    for _ in range(steps):
        at = thresholds(gaps)
        level = np.bincount(row, weights[column], minlength=len(kept))
        p = 1 / (1 + np.exp(-np.clip(level[:, None] - at[None, :], -30, 30)))
        # Likelihood of a grade: P(above it - 1) - P(above it).
        edge = np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], 1)
        rows = np.arange(len(p))
        chance = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-12)
        bend = edge * (1 - edge)
        d_level = (bend[rows, grades] - bend[rows, grades + 1]) / chance
        d_at = np.zeros((len(p), n_grades + 2))
        d_at[rows, grades] -= bend[rows, grades] / chance
        d_at[rows, grades + 1] += bend[rows, grades + 1] / chance
        d_at = d_at[:, 1:-1].sum(0)
        grad_w = np.bincount(column, d_level[row], minlength=len(used)) / len(p) - penalty * weights
        grad_g = np.concatenate([[d_at.sum()], [d_at[k:].sum() * np.exp(gaps[k]) for k in range(1, n_grades)]]) / len(p)
        speed_w += grad_w**2
        speed_g += grad_g**2
        weights += 0.1 * grad_w / np.sqrt(speed_w)
        gaps += 0.1 * grad_g / np.sqrt(speed_g)
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weights
    return OrdinalModel(full, thresholds(gaps))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, grades: int = 3) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled texts.

    Labels above 1 are taken as grades; labels of only 0 and 1 are graded by
    ``grade``. With one grade only, or no labels, no text is toxic (or all are).
    """
    features, values = labelled_features(docs, labels, label, word_features, LETTERS_AND_DIGITS, max_rows)
    values = np.maximum(values, 0).astype(int)
    if not len(values) or values.min() > 0 or values.max() == 0:
        at = -10.0 if len(values) and values.min() > 0 else 10.0
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), np.arange(grades) + at)
    if values.max() == 1:
        values = grade(features, values == 1, grades)
    return fit_ordinal(features, values, max(grades, int(values.max())))


def score_toxicity(docs: DataFrame, model: OrdinalModel, toxic_at: float = TOXIC_AT, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``severity`` (expected grade, 0 for clean) and ``toxic`` (chance of any grade above 0 is at least ``toxic_at``).

    Reads whole texts. A null or empty text has no features and the severity of an unmarked text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def score(texts: pa.Array) -> list[pa.Array]:
        own = OrdinalModel(*shared.value)
        above = np.concatenate([own.above(word_features(words)) for _, words in pieces(texts, LETTERS_AND_DIGITS)])
        return [pa.array(above.sum(1)), pa.array(above[:, 0] >= toxic_at)]

    fields = [T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    return with_text_columns(docs, score, fields, drop=drop)
