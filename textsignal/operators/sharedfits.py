"""Many ridge logistic regressions of the same posts, fitted to convergence in shared passes.

The models differ in their labels, in the posts they are fitted on or in the coordinates their penalty
is measured in. A pass over the posts gives every model's slope, so a search with dozens of
models reads the posts about as often as a single fit. Steps are those of L-BFGS, started from
the spread of each coordinate, which makes few steps enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.operators.distributed import dealt, partition_sum

CHUNK_ROWS = 512        # rows whose scores under all models are held at once
TOLERANCE = 1e-6        # estimated distance of the mean loss from its minimum
CONVERGED = 1e-10       # the same for models that are kept or tested one by one
MEMORY = 10


@dataclass
class Space:
    """Coordinates of a model: what each feature weighs in them, and how they are spread over its rows.

    ``weights`` is a matrix with a column per coordinate, or a factor per feature. Coordinates are
    ``orthogonal`` if their products sum to zero over the rows; others are taken as uncorrelated.
    """

    weights: np.ndarray
    count: int
    mean: np.ndarray
    variance: np.ndarray
    orthogonal: bool = False
    penalty: float = 1.0

    def shorten(self, slope: np.ndarray) -> np.ndarray:
        """A step for a slope, as if every score were at its steepest (a quarter)."""
        if self.orthogonal:
            spread = self.count * (self.variance + self.mean ** 2) / 4 + self.penalty
            border = self.count * self.mean / 4
            last = (slope[-1] - border @ (slope[:-1] / spread)) / (self.count / 4 - border @ (border / spread))
            return np.append((slope[:-1] - last * border) / spread, last)
        inside = (slope[:-1] - self.mean * slope[-1]) / (self.count * self.variance / 4 + self.penalty)
        return np.append(inside, slope[-1] / (self.count / 4) - self.mean @ inside)

    def to_features(self, place: np.ndarray) -> np.ndarray:
        inside = self.weights * place[:-1] if self.weights.ndim == 1 else self.weights @ place[:-1]
        return np.append(inside, place[-1])

    def slope(self, place: np.ndarray, sums: np.ndarray) -> np.ndarray:
        inside = self.weights * sums[:-1] if self.weights.ndim == 1 else self.weights.T @ sums[:-1]
        return np.append(inside + self.penalty * place[:-1], sums[-1])


class Descent:
    """The steps of one model towards its minimum."""

    def __init__(self, space: Space, tolerance: float):
        self.space, self.tolerance = space, tolerance
        self.place = self.trial = np.zeros(len(space.mean) + 1)
        self.slope = self.step = None
        self.size, self.pairs, self.done = 1.0, [], False

    def _downhill(self) -> np.ndarray:
        """The L-BFGS direction, from the coordinates' spread and the latest steps."""
        q, kept = -self.slope, []
        for s, y in reversed(self.pairs):
            share = (s @ q) / (s @ y)
            q = q - share * y
            kept.append(share)
        q = self.space.shorten(q)
        for (s, y), share in zip(self.pairs, reversed(kept)):
            q = q + (share - (y @ q) / (s @ y)) * s
        return q

    def take(self, sums: np.ndarray) -> None:
        """Go on from the summed feature slopes at ``trial``."""
        slope = self.space.slope(self.trial, sums)
        if self.step is not None:
            before, after = self.slope @ self.step, slope @ self.step
            if after > -before / 2 and self.size > 1e-10:
                # Too far: the slope along the step points back. Try where a straight line has it vanish.
                self.size *= max(before / (before - after), 0.1)
                self.trial = self.place + self.size * self.step
                return
            pair = self.trial - self.place, slope - self.slope
            if pair[0] @ pair[1] > 0:
                self.pairs = [*self.pairs, pair][-MEMORY:]
        self.place, self.slope, self.size = self.trial, slope, 1.0
        self.done = slope @ self.space.shorten(slope) <= self.tolerance * self.space.count
        self.step = self._downhill()
        self.trial = self.place if self.done else self.place + self.step


def sparse_rows(posts: DataFrame, group: Column, features: str = "features", extra: Sequence[str] = ()) -> DataFrame:
    """Posts as ``group`` and the ``indices`` and ``values`` of their features, with some columns kept."""
    plain = F.unwrap_udt(features)
    every = F.sequence(F.lit(0), F.size(plain["values"]) - 1)
    return posts.select(group.cast("int").alias("group"), F.coalesce(plain["indices"], every).alias("indices"),
                        plain["values"].alias("values"), *extra)


def held_rows(rows: DataFrame, count: int) -> DataFrame:
    """The rows kept in memory for many passes, in few and full tasks."""
    return dealt(rows, count).persist()


def chunks(batch: pa.RecordBatch, most: int = CHUNK_ROWS):
    """Groups, row starts, feature numbers and values of a few rows at a time."""
    group = batch.column("group").to_numpy(zero_copy_only=False)
    lists = batch.column("indices")
    starts = lists.offsets.to_numpy()
    index, value = lists.values.to_numpy(), batch.column("values").values.to_numpy()
    shift = batch.column("values").offsets[0].as_py() - starts[0]
    for low in range(0, len(group), most):
        bounds = starts[low:low + most + 1]
        yield (group[low:low + most], bounds - bounds[0], index[bounds[0]:bounds[-1]],
               value[bounds[0] + shift:bounds[-1] + shift])


def row_scores(starts: np.ndarray, index: np.ndarray, value: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row's score under every model; the last row of ``weights`` holds the intercepts."""
    out = np.tile(weights[-1], (len(starts) - 1, 1))
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        out[filled] += np.add.reduceat(weights[index] * value[:, None], starts[filled], axis=0)
    return out


def summed_slopes(rows: DataFrame, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope of every model's summed log loss by each feature's weight and, last, by the intercept."""

    def add_up(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros_like(weights)
        for group, starts, index, value in chunks(batch):
            label = labels[group]
            error = 0.5 * (1 + np.tanh(row_scores(starts, index, value, weights) / 2)) - label
            error[label < 0] = 0
            total[-1] += error.sum(axis=0)
            if len(index):
                order = np.argsort(index.astype(np.int16) if len(weights) < 2 ** 15 else index, kind="stable")
                row, found = np.repeat(np.arange(len(group)), np.diff(starts))[order], index[order]
                first = np.flatnonzero(np.diff(found, prepend=-1))
                total[found[first]] += np.add.reduceat(error[row] * value[order, None], first, axis=0)
        return total

    return partition_sum(rows, add_up, weights.shape, arrow=True)


def fit_together(rows: DataFrame, spaces: list[Space], labels: np.ndarray,
                 tolerance: float | None = None) -> np.ndarray:
    """Weights of the features and, last, the intercept: a column per model.

    ``labels`` has a row per ``group`` of the rows and a column per model: the label that the model is
    to learn for that group, or -1 where it doesn't see the group. The fits end at ``TOLERANCE`` or the one given.
    """
    models = [Descent(space, tolerance or TOLERANCE) for space in spaces]
    while going := [m for m, model in enumerate(models) if not model.done]:
        weights = np.stack([models[m].space.to_features(models[m].trial) for m in going], axis=1)
        sums = summed_slopes(rows, weights, labels[:, going])
        for m, column in zip(going, sums.T):
            models[m].take(column)
    return np.stack([model.space.to_features(model.place) for model in models], axis=1)


def right_answers(rows: DataFrame, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per model, how many rows it predicts right and how many it is asked about (label not -1)."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((2, weights.shape[1]))
        for group, starts, index, value in chunks(batch):
            label = labels[group]
            total += ((row_scores(starts, index, value, weights) > 0) == label).sum(axis=0), (label >= 0).sum(axis=0)
        return total

    return partition_sum(rows, count, (2, weights.shape[1]), arrow=True)
