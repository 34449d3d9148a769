"""Uncentred truncated SVD of a scaled feature matrix.

The right singular vectors of a tall matrix X (n posts by d features) are
the eigenvectors of its Gramian X'X, a d-by-d matrix whose size does not
depend on n. A post has few non-zero features, so its share of the Gramian is
the products of their pairs. Each task adds these up in a triangle; the triangles are
added up in parts, and one task per fit takes the sum for ``numpy.linalg.eigh``. Only
the top vectors reach the driver. Projections run on the executors.

Scaling divides by a per-feature factor, so the Gramian of scaled rows is
``D G D`` with D the diagonal of factors: one unscaled Gramian per row
subset serves every scaling fitted on it (for instance, each CV fold).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsignal.operators.features import BASE_AFTER_WORDS, FeatureLayout
from textsignal.operators.sharedfits import Space, chunks, sparse_rows

PAIR_ROWS = 256         # posts whose pairs are held at once
PART_SIZE = 100_000     # sums that travel together
MOST_TRIANGLES = 32     # tasks that sum a triangle per fold, or as many as there are cores


@dataclass
class Moments:
    """Row count, column sums and uncentred Gramian of a set of feature rows."""

    n: int
    sums: np.ndarray
    gram: np.ndarray

    def population_std(self) -> np.ndarray:
        """Population deviation per feature, 1 for constant features."""
        if self.n == 0:
            return np.ones_like(self.sums)
        mean = self.sums / self.n
        var = np.maximum(np.diag(self.gram) / self.n - mean ** 2, 0.0)
        std = np.sqrt(var)
        # Treat round-off residue on constant columns as constant.
        tiny = 1e-12 * np.maximum(1.0, np.abs(mean))
        return np.where(std > tiny, std, 1.0)


def pair_sums(posts: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Summed products of all feature pairs per ``fold``, cut into numbered ``part``s of the upper triangle.

    Each post gets one more feature, numbered ``width`` and always 1. Its
    products are the column sums and the row count. A task adds its posts'
    products up in one triangle per fold, so what is shuffled depends on the number
    of tasks and features and not on the posts.
    """
    size = (width + 1) * (width + 2) // 2

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, starts, index, value in chunks(batch, PAIR_ROWS):
                keys, products = pair_products(starts, index, value, width)
                fold = np.repeat(fold, (np.diff(starts) + 1) * (np.diff(starts) + 2) // 2)
                for f in np.unique(fold):
                    np.add.at(sums.setdefault(int(f), np.zeros(size)), keys[fold == f], products[fold == f])
        for fold, total in sums.items():
            for part, low in enumerate(range(0, size, PART_SIZE)):
                yield pa.RecordBatch.from_pydict({
                    "fold": pa.array([fold], pa.int32()), "part": pa.array([part], pa.int32()),
                    "sums": pa.array([total[low:low + PART_SIZE].tobytes()], pa.binary())})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(blob) for blob in group["sums"])
        return group[:1].assign(sums=[total.tobytes()])

    schema = "fold int, part int, sums binary"
    rows = sparse_rows(posts, F.coalesce("fold", F.lit(-1)), features)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, MOST_TRIANGLES)
    return rows.coalesce(tasks).mapInArrow(add_up, schema).groupBy("fold", "part").applyInPandas(merge, schema)


def pair_products(starts: np.ndarray, index: np.ndarray, value: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Triangle places and products of every pair of a row's entries, the constant 1 included."""
    ends = starts[1:]
    index, value = np.insert(index.astype(np.int64), ends, width), np.insert(value, ends, 1.0)
    lengths = np.diff(starts) + 1
    # An entry is paired with itself and with all that follow it in its row.
    partners = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(index))
    first = np.repeat(np.arange(len(index)), partners)
    second = first + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    high = index[second]
    return high * (high + 1) // 2 + index[first], value[first] * value[second]


def _whole(parts: Iterable[tuple[int, bytes]], width: int) -> Moments:
    """Moments from the numbered parts of one or more folds' pair sums."""
    total = np.zeros((width + 1) * (width + 2) // 2)
    for part, blob in parts:
        added = np.frombuffer(blob)
        total[part * PART_SIZE:][:len(added)] += added
    if not total[-1]:
        raise ValueError("cannot take moments of an empty row set")
    whole = np.zeros((width + 1, width + 1))
    whole[np.tril_indices(width + 1)] = total
    whole += np.tril(whole, -1).T
    return Moments(int(round(whole[width, width])), whole[width, :width].copy(), whole[:width, :width])


@dataclass
class SvdProjection:
    """Scaling factors and the top right singular vectors (columns of ``vectors``)."""

    factors: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    @classmethod
    def fit(cls, m: Moments, k: int) -> "SvdProjection":
        factors = 1.0 / m.population_std()
        scaled = m.gram * np.outer(factors, factors)
        values, vecs = np.linalg.eigh(scaled)
        order = np.argsort(values)[::-1][:k]
        top, vals = vecs[:, order], np.maximum(values[order], 0.0)
        # Sign rule: each vector's entry of largest magnitude is positive
        # (ties: the first such feature in name order, i.e. lowest index).
        for c in range(top.shape[1]):
            j = int(np.argmax(np.abs(top[:, c])))
            if top[j, c] < 0:
                top[:, c] = -top[:, c]
        return cls(factors, top, np.sqrt(vals))

    @property
    def rank(self) -> int:
        return self.vectors.shape[1]

    def weights(self) -> np.ndarray:
        """Projection weights on unscaled features: D V."""
        return self.vectors * self.factors[:, None]

    def project(self, posts: DataFrame, layout: FeatureLayout, out_col: str = "components") -> DataFrame:
        """Add ``out_col``, the scaled row dotted with each singular vector.

        Runs as an Arrow-batched pandas UDF over the posts' token lists and
        base columns; the weights (features by rank) ship with the UDF.
        """
        return posts.withColumn(out_col, project_column(self.weights(), layout))

    def project_vector(self, posts: DataFrame, layout: FeatureLayout,
                       out_col: str = "components") -> DataFrame:
        arr = f"_{out_col}_arr"
        return (self.project(posts, layout, arr)
                .withColumn(out_col, array_to_vector(F.col(arr))).drop(arr))


def fitted_components(sums: DataFrame, width: int, holdouts: list[int], k: int) -> DataFrame:
    """The top ``k`` components without each of some folds (-1: of all posts), a task for each.

    Besides the fit, a row has ``n`` and ``column_sums`` of the posts it was fitted on.
    """

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        m = _whole(zip(group["part"], group["sums"]), width)
        fitted = SvdProjection.fit(m, k)
        blobs = {"column_sums": m.sums, "factors": fitted.factors, "vectors": fitted.vectors, "singular_values": fitted.singular_values}
        return group[["holdout"]][:1].assign(n=m.n, **{name: [np.ascontiguousarray(v).tobytes()] for name, v in blobs.items()})

    each = sums.select(F.explode(F.array(*[F.lit(h) for h in holdouts])).alias("holdout"), "fold", "part", "sums")
    return each.where("fold != holdout OR holdout = -1").groupBy("holdout").applyInPandas(
        fit, "holdout int, n long, column_sums binary, factors binary, vectors binary, singular_values binary")


def read_components(row: Row, k: int) -> tuple[SvdProjection, Space]:
    """The first ``k`` components of a row of ``fitted_components``, and their spread over the fitted posts."""
    factors, values, sums = (np.frombuffer(row[c]) for c in ("factors", "singular_values", "column_sums"))
    fitted = SvdProjection(factors, np.frombuffer(row["vectors"]).reshape(len(factors), -1)[:, :k], values[:k])
    weights, n = fitted.weights(), row["n"]
    mean = sums @ weights / n
    return fitted, Space(weights, n, mean, np.maximum(fitted.singular_values ** 2 / n - mean ** 2, 0), orthogonal=True)


def project_column(weights: np.ndarray, layout: FeatureLayout) -> Column:
    """Column of ``x . weights`` (an array of rank values) for each post."""
    base_cols = list(layout.before) + list(BASE_AFTER_WORDS)
    names = layout.names
    base_idx = np.array([names.index(c) for c in base_cols])
    base_w = weights[base_idx, :]
    off = layout.term_offset()
    term_index = {t: off + i for i, t in enumerate(layout.terms)}
    rank = weights.shape[1]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(tokens: pd.Series, base: pd.DataFrame) -> pd.Series:
        n = len(tokens)
        out = base.to_numpy(dtype="float64") @ base_w if rank else np.zeros((n, 0))
        lengths = tokens.map(lambda t: 0 if t is None else len(t)).to_numpy()
        if lengths.sum():
            flat = pd.Series(np.concatenate([t for t in tokens if t is not None and len(t)]))
            idx = flat.map(term_index)
            rows = np.repeat(np.arange(n), lengths)
            keep = idx.notna().to_numpy()
            if keep.any():
                kept_rows = rows[keep]
                contrib = weights[idx[keep].astype(int).to_numpy()]
                uniq, starts = np.unique(kept_rows, return_index=True)
                out[uniq] += np.add.reduceat(contrib, starts, axis=0)
        return pd.Series(list(out))

    return project(F.col("tokens"), F.struct(*[F.col(c).cast("double") for c in base_cols]))
