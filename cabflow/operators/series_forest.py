"""A regression forest of its own for every series of a table.

All series share their days' features, so the features are cut into bins once
and travel with the tasks; they are bounded by the number of days. A task
grows all trees of a series together, one level at a time: histograms of the
values by tree, node, feature and bin give every node its best split.
"""

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's functions with the task instead of importing them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bin_features(known: np.ndarray, asked: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the bin of every value, feature by feature; borders are quantiles of the ``known`` rows."""
    placed = []
    for column, other in zip(known.T, asked.T):
        values = np.unique(column)
        if len(values) > bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:], method="higher"))
        borders = (values[1:] + values[:-1]) / 2
        placed.append([np.searchsorted(borders, x) for x in (column, other)])
    return np.array([x for x, _ in placed]), np.array([x for _, x in placed])


def forest_predictions(values: np.ndarray, known: np.ndarray, asked: np.ndarray, trees: int, depth: int, bins: int, seed: int) -> np.ndarray:
    """Grow ``trees`` regression trees on one series and average what they predict for the days ``asked``.

    ``known`` and ``asked`` hold bins by feature and day. Each tree weighs the days by a Poisson
    draw and each node looks at a random third of the features. Predictions lie within the range of ``values``.
    """
    rng = np.random.default_rng(seed)
    n_features, n_days = known.shape
    weights = rng.poisson(1.0, (trees, n_days)).astype(float)
    # A tree that drew no day at all takes every day once.
    weights[weights.sum(1) == 0] = 1.0
    tree, feature = np.arange(trees)[:, None], np.arange(n_features)[:, None, None]
    node, reached = np.zeros((trees, n_days), int), np.zeros((trees, asked.shape[1]), int)
    for level in range(depth + 1):
        nodes = 2**level
        place = tree * nodes + node
        if level == depth:
            count, total = (np.bincount(place.ravel(), w.ravel(), trees * nodes) for w in (weights, weights * values))
            leaves = np.divide(total, count, out=np.zeros_like(total), where=count > 0)
            found = leaves[tree * nodes + reached].mean(0)
            return np.clip(found, values.min(), values.max())
        cell = ((feature * trees * nodes + place) * bins + known[:, None, :]).ravel()
        size = (n_features, trees * nodes, bins)
        count, total = (np.bincount(cell, np.tile(w.ravel(), n_features), np.prod(size)).reshape(size).cumsum(2) for w in (weights, weights * values))
        all_count, all_total = count[..., -1:], total[..., -1:]
        with np.errstate(all="ignore"):
            gain = total**2 / count + (all_total - total) ** 2 / (all_count - count) - all_total**2 / all_count
        looked_at = rng.random((n_features, trees * nodes)).argsort(0) < -(-n_features // 3)
        gain[(count <= 0) | (count >= all_count) | ~looked_at[..., None]] = 0.0
        gain = gain.transpose(1, 0, 2).reshape(trees * nodes, -1)
        best = gain.argmax(1)
        split = gain[np.arange(len(best)), best] > 1e-9 * np.maximum(all_total[0, :, 0] ** 2, 1.0)
        chosen, border = best // bins, np.where(split, best % bins, bins)
        node = 2 * node + (known[chosen[place], np.arange(n_days)] > border[place])
        place = tree * nodes + reached
        reached = 2 * reached + (asked[chosen[place], np.arange(asked.shape[1])] > border[place])


def predict_series(
    series: DataFrame,
    keys: list[str],
    known: list[tuple],
    asked: list[tuple],
    trees: int = 20,
    depth: int = 5,
    bins: int = 32,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Train a forest on every row's ``values`` and predict the days ``asked``.

    ``known`` holds the features of the days of ``values``, in order, and ``asked`` those of the days to predict; neither
    may hold nulls. Adds ``predictions``, one value for each day asked for. A series is one row and its forest depends on
    no other row, so series spread over any number of tasks.
    """
    known_bins, asked_bins = bin_features(np.array(known, float), np.array(asked, float), bins)
    grow = functools.partial(forest_predictions, known=known_bins, asked=asked_bins, trees=trees, depth=depth, bins=bins, seed=seed)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(predictions=[grow(np.asarray(v, float)) for v in rows["values"]])

    spread = series.repartition(partitions or 4 * series.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*keys))
    return spread.mapInPandas(run, T.StructType([*series.schema.fields, T.StructField("predictions", T.ArrayType(T.DoubleType()))]))
