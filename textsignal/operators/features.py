"""Model features: assembly, population-deviation scaling, k-means cluster feature.

Every post's features form one sparse vector, ordered by feature name:
``all_caps``, ``cluster_0``, ``cluster_1``, ``exclamations``,
``favorite_count``, ``hashtags``, ``is_quote_status``, ``mentions``,
``retweet_count``, ``retweeted``, ``truncated``, ``w_<term>`` for each
vocabulary term in code point order, and ``words``. The bag of words comes
from ``CountVectorizerModel`` and the vector from ``VectorAssembler``, both
JVM-side and shuffle-free.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.functions.text import dictionary
from textsignal.operators.distributed import dealt

# Numeric base features, in name order around the bag of words.
BASE_BEFORE_WORDS = ("all_caps", "exclamations", "favorite_count", "hashtags", "is_quote_status",
                     "mentions", "retweet_count", "retweeted", "truncated")
BASE_AFTER_WORDS = ("words",)
CLUSTER_COLUMNS = ("cluster_0", "cluster_1")


@dataclass(frozen=True)
class FeatureLayout:
    """Names and order of the entries of a feature vector."""

    terms: tuple[str, ...]
    with_clusters: bool

    @property
    def before(self) -> tuple[str, ...]:
        if not self.with_clusters:
            return BASE_BEFORE_WORDS
        return (BASE_BEFORE_WORDS[0],) + CLUSTER_COLUMNS + BASE_BEFORE_WORDS[1:]

    @property
    def names(self) -> list[str]:
        return list(self.before) + [f"w_{t}" for t in self.terms] + list(BASE_AFTER_WORDS)

    @property
    def width(self) -> int:
        return len(self.before) + len(self.terms) + len(BASE_AFTER_WORDS)

    def term_offset(self) -> int:
        return len(self.before)


def layout_for(vocabulary: DataFrame, with_clusters: bool) -> FeatureLayout:
    """Feature layout of a vocabulary table (bounded by its size parameter)."""
    terms = sorted(r["term"] for r in vocabulary.select("term").collect())
    return FeatureLayout(tuple(terms), with_clusters)


def assemble(posts: DataFrame, layout: FeatureLayout, out_col: str = "features") -> DataFrame:
    """Add the sparse feature vector of each post (tokens and base columns needed)."""
    counter = CountVectorizerModel.from_vocabulary(list(layout.terms), inputCol="tokens",
                                                   outputCol="_bow")
    with_bow = counter.transform(posts)
    for c in layout.before + BASE_AFTER_WORDS:
        with_bow = with_bow.withColumn(f"_f_{c}", F.col(c).cast("double"))
    inputs = [f"_f_{c}" for c in layout.before] + ["_bow"] + [f"_f_{c}" for c in BASE_AFTER_WORDS]
    assembled = VectorAssembler(inputCols=inputs, outputCol=out_col).transform(with_bow)
    return assembled.drop(*inputs)


def add_cluster_indicators(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """One 0/1 column per cluster id 0 and 1; no cluster gives zeros."""
    return df.withColumns({name: (F.col(cluster_col) == i).cast("int")
                           for i, name in enumerate(CLUSTER_COLUMNS)})


@dataclass
class PopulationScaler:
    """Divides each feature by its population standard deviation (1 when constant)."""

    count: int
    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: str = "features") -> "PopulationScaler":
        s = df.select(Summarizer.metrics("count", "mean", "variance")
                      .summary(F.col(features)).alias("s")).first()["s"]
        n = int(s["count"])
        mean = s["mean"].toArray()
        var = s["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
        std = np.sqrt(np.maximum(var, 0.0))
        return cls(n, mean, np.where(std > 0, std, 1.0))

    @property
    def factors(self) -> np.ndarray:
        return 1.0 / self.std

    def transformer(self, features: str = "features", out_col: str = "scaled") -> ElementwiseProduct:
        """The scaling as an MLlib stage, which can be saved and loaded with the model."""
        return ElementwiseProduct(scalingVec=Vectors.dense(self.factors), inputCol=features,
                                  outputCol=out_col)

    def transform(self, df: DataFrame, features: str = "features",
                  out_col: str = "scaled") -> DataFrame:
        """Scale without centring, so sparse vectors stay sparse."""
        return self.transformer(features, out_col).transform(df)


def linear_score(weights: np.ndarray, layout: FeatureLayout) -> Column:
    """x . weights for a post, from its base columns and its token list.

    Evaluated JVM-side: base columns times constants plus a fold over the
    tokens that looks up their weights (as many as the vocabulary has terms).
    """
    names = layout.names
    total = F.lit(0.0)
    for c in layout.before + BASE_AFTER_WORDS:
        total = total + F.col(c).cast("double") * F.lit(float(weights[names.index(c)]))
    off = layout.term_offset()
    terms = list(layout.terms)
    if terms:
        weight = dictionary({t: float(weights[off + i]) for i, t in enumerate(terms)}, "double")
        total = total + F.aggregate("tokens", F.lit(0.0), lambda acc, t: acc + F.coalesce(weight(t), F.lit(0.0)))
    return total


@dataclass
class ClusterFeature:
    """Two-cluster k-means fitted on scaled training posts.

    ``centres`` are in standardized units (centred and scaled). Training
    posts keep their fitted cluster; other posts take the centre nearest to
    their unscaled features. Cluster 0 is the larger training cluster.
    """

    centres: np.ndarray
    cost: float
    sizes: tuple[int, int]

    @staticmethod
    def fit(train: DataFrame, scaler: PopulationScaler, features: str = "features", k: int = 2,
            seed: int = 42, starts: int = 5, max_iter: int = 300):
        """Fit on ``train``; returns the fitted feature and the training rows with ``cluster``."""
        # Every step of every start reads these rows, so only the vectors are kept.
        scaled = dealt(scaler.transform(train, features).select("scaled"), scaler.count).persist()
        best = None
        for i in range(starts):
            model = KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="scaled",
                           predictionCol="_cl").fit(scaled)
            cost = model.summary.trainingCost
            if best is None or cost < best[1]:
                best = (model, cost)
        model, cost = best
        sizes = {r["_cl"]: r["count"] for r in model.transform(scaled).groupBy("_cl").count().collect()}
        order = sorted(range(k), key=lambda c: (-sizes.get(c, 0), c))
        renumber = F.lit(None).cast("int")
        for new, old in enumerate(order):
            renumber = F.when(F.col("_cl") == old, F.lit(new)).otherwise(renumber)
        centres = np.array([model.clusterCenters()[old] for old in order])
        centred = centres - scaler.mean * scaler.factors
        fitted = ClusterFeature(centred, cost, tuple(sizes.get(o, 0) for o in order))
        scaled.unpersist()
        train_clusters = (model.transform(scaler.transform(train, features))
                          .withColumn("cluster", renumber).drop("_cl", "scaled"))
        return fitted, train_clusters

    @classmethod
    def from_table(cls, centres: DataFrame, layout: FeatureLayout) -> "ClusterFeature":
        """A stored fit: one row per ``cluster`` and named ``feature``, a number set by the vocabulary size."""
        place = {name: i for i, name in enumerate(layout.names)}
        rows = centres.collect()
        values = np.zeros((1 + max(r["cluster"] for r in rows), layout.width))
        for r in rows:
            values[r["cluster"], place[r["feature"]]] = r["value"]
        return cls(values, float("nan"), (0,) * len(values))

    def nearest(self, posts: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Cluster of the centre nearest to each post's unscaled features."""
        norms = (self.centres ** 2).sum(axis=1)
        # ||x - c||^2 = ||x||^2 - 2 x.c + ||c||^2; ||x||^2 is common to all centres.
        dists = [F.lit(float(norms[i])) - 2 * linear_score(self.centres[i], layout)
                 for i in range(len(self.centres))]
        best = F.lit(0)
        best_d = dists[0]
        for i in range(1, len(dists)):
            best = F.when(dists[i] < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, dists[i])
        return posts.withColumn("cluster", best.cast("int"))
