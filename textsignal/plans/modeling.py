"""Model features, reduction and logistic models of the signal study.

``ModelStudy`` extends a ``Study`` with the stored model frame (every split
post with tokens, style counts, fold and cluster), the fitted cluster
feature, SVD projections and logistic models. Only model parameters and
metrics reach the driver; features stay in executors as sparse vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.operators import evaluation as ev
from textsignal.operators import sampling, silhouette, summaries
from textsignal.operators.distributed import dealt
from textsignal.operators.features import (
    BASE_AFTER_WORDS, CLUSTER_COLUMNS, ClusterFeature, FeatureLayout, PopulationScaler,
    add_cluster_indicators, assemble, layout_for, linear_score)
from textsignal.operators.sharedfits import CONVERGED, Space, fit_together, held_rows, right_answers, sparse_rows
from textsignal.operators.svd import SvdProjection, fitted_components, pair_sums, read_components
from textsignal.plans.study import Study
from textsignal.sources.sinks import try_read

RANK_GRID = tuple(range(80, 121, 4))
NO_LIMIT = 2**31 - 1    # steps of a fit that ends when it has converged

METRIC_ORDER = ("accuracy", "roc_auc", "precision_0", "recall_0", "f1_0", "support_0",
                "precision_1", "recall_1", "f1_1", "support_1", "macro_f1", "weighted_f1")


def logistic(c: float, n: int, l1_ratio: float = 0.0, features: str = "features",
             max_iter: int = NO_LIMIT) -> LogisticRegression:
    """Logistic regression minimising sum of log losses + penalty / c.

    MLlib minimises the mean log loss plus regParam times the penalty, so
    regParam = 1 / (c n) for n training rows; ``standardization`` is off
    because features arrive already scaled. It runs until it converges.
    """
    return LogisticRegression(featuresCol=features, labelCol="label", regParam=1.0 / (c * n),
                              elasticNetParam=l1_ratio, standardization=False, maxIter=max_iter,
                              tol=1e-6, family="binomial")


def predictions_of(model, df: DataFrame, name: str) -> DataFrame:
    """Predictions table rows ``(model, post_id, label, prediction, score)``."""
    scored = model.transform(df)
    score = vector_to_array("probability")[1]
    return scored.select(F.lit(name).alias("model"), "post_id", "label",
                         (score > 0.5).cast("int").alias("prediction"), score.alias("score"))


def weighted_predictions(weights: np.ndarray, layout: FeatureLayout, posts: DataFrame, name: str) -> DataFrame:
    """The same for model-frame rows under a logistic model given as feature weights and, last, the intercept."""
    score = 1 / (1 + F.exp(-(linear_score(weights, layout) + F.lit(float(weights[-1])))))
    return posts.select("post_id", "label", score.alias("score")).select(
        F.lit(name).alias("model"), "post_id", "label", (F.col("score") > 0.5).cast("int").alias("prediction"), "score")


class ModelStudy:
    """Model-side tables of one study run."""

    def __init__(self, study: Study, cluster_starts: int = 5):
        self.study = study
        self.spark = study.spark
        self.store = study.store
        self.cluster_starts = cluster_starts
        self._layouts: dict[bool, FeatureLayout] = {}

    # ---- frames -------------------------------------------------------
    def model_posts(self) -> DataFrame:
        """Split posts with tokens, style counts and, for training posts, fold (stored)."""
        def build():
            posts = summaries.add_style_counts(self.study.post_tokens())
            train = sampling.assign_folds(posts.where(F.col("split") == "train"),
                                          self.study.params.n_folds)
            test = posts.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
            return train.unionByName(test)
        return self.store.get("model_posts", build)

    def layout(self, with_clusters: bool = True) -> FeatureLayout:
        if with_clusters not in self._layouts:
            self._layouts[with_clusters] = layout_for(self.study.vocabulary(), with_clusters)
        return self._layouts[with_clusters]

    def model_frame(self) -> DataFrame:
        """Model posts with their cluster and cluster indicators (stored)."""
        def build():
            base = self.layout(with_clusters=False)
            posts = assemble(self.model_posts(), base, "base_features")
            train = posts.where(F.col("split") == "train")
            scaler = PopulationScaler.fit(train, "base_features")
            fitted, train_clusters = ClusterFeature.fit(
                train, scaler, "base_features", seed=self.study.params.seed,
                starts=self.cluster_starts)
            test = fitted.nearest(posts.where(F.col("split") == "test"), base)
            self._store_centres(fitted, base)
            both = train_clusters.unionByName(test).drop("base_features")
            return add_cluster_indicators(both)
        return self.store.get("model_frame", build)

    def _store_centres(self, fitted: ClusterFeature, layout: FeatureLayout) -> None:
        names = layout.names
        rows = [(int(c), names[j], float(fitted.centres[c, j]))
                for c in range(fitted.centres.shape[0]) for j in range(len(names))]
        df = self.spark.createDataFrame(rows, "cluster int, feature string, value double")
        self.store.put("cluster_centres", df)

    def features(self, df: DataFrame | None = None) -> DataFrame:
        """Model frame rows with the full named feature vector."""
        return assemble(self.model_frame() if df is None else df, self.layout(True))

    def train(self) -> DataFrame:
        return self.features().where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.features().where(F.col("split") == "test")

    # ---- model input in long form ---------------------------------------
    def model_input(self) -> DataFrame:
        """One row per post and non-zero feature, training and test (stored)."""
        def build():
            frame = self.model_frame()
            vocab = self.study.vocabulary().select("term")
            words = (frame.select("post_id", "split", "label", F.explode("tokens").alias("term"))
                     .join(F.broadcast(vocab), "term")
                     .groupBy("post_id", "split", "label", "term")
                     .agg(F.count(F.lit(1)).cast("double").alias("value"))
                     .select("post_id", "split", "label",
                             F.concat(F.lit("w_"), F.col("term")).alias("feature"), "value"))
            base_names = list(self.layout(True).before) + list(BASE_AFTER_WORDS)
            stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                   F.col(c).cast("double").alias("value"))
                                          for c in base_names]))
            base = (frame.select("post_id", "split", "label", stacked.alias("f"))
                         .select("post_id", "split", "label", "f.feature", "f.value")
                         .where(F.col("value") != 0))
            return words.unionByName(base)
        return self.store.get("model_input", build)

    # ---- moments and SVD -------------------------------------------------
    def pair_sums(self) -> DataFrame:
        """Summed products of the training posts' feature pairs, per fold (stored)."""
        return self.store.get("feature_pair_triangles", lambda: pair_sums(self.train(), self.layout(True).width))

    def components(self, k: int, holdout: int | None = None) -> tuple[SvdProjection, Space]:
        """The top ``k`` components of the training posts, without those of one fold if given, and their spread.

        All fits are stored together, with as many components as the rank search needs.
        """
        most, holdouts = max(k, *RANK_GRID), [-1, *range(self.study.params.n_folds)]
        fits = self.store.get(f"components_{most}", lambda: fitted_components(
            self.pair_sums(), self.layout(True).width, holdouts, most))
        return read_components(fits.where(F.col("holdout") == (-1 if holdout is None else holdout)).first(), k)

    def svd(self, k: int, holdout: int | None = None) -> SvdProjection:
        return self.components(k, holdout)[0]

    # ---- logistic models ------------------------------------------------
    def baseline(self):
        """L2 logistic regression (C = 1) on all scaled features; returns (model, scaler)."""
        train = self.train().select("label", "features")
        scaler = PopulationScaler.fit(train)
        # The fit keeps its rows in memory by itself.
        scaled = dealt(scaler.transform(train).select("label", "scaled"), scaler.count)
        model = logistic(1.0, scaler.count, features="scaled").fit(scaled)
        model.write().overwrite().save(self.store.path("models/logistic_baseline"))
        scaler.transformer().write().overwrite().save(
            self.store.path("models/logistic_baseline_scaling"))
        return model, scaler

    def svd_logistic(self, rank: int):
        """Scaling, rank-``rank`` SVD and L2 logistic regression fitted on training posts.

        A component is a sum over features, so the model is kept as a weight per feature and, last, its
        intercept, and only the sparse posts are held in memory.
        """
        proj, space = self.components(rank)
        rows = held_rows(sparse_rows(self.train(), F.col("label")), space.count)
        weights = fit_together(rows, [space], np.array([[0], [1]]), CONVERGED)[:, 0]
        rows.unpersist()
        self.store.put("models/logistic_svd", self.spark.createDataFrame([(weights.tolist(),)], "weights array<double>"))
        self._save_projection(proj, "models/logistic_svd_projection")
        return weights

    def _save_projection(self, proj: SvdProjection, name: str) -> None:
        names = self.layout(True).names
        w = proj.weights()
        rows = [(names[j], c, float(w[j, c])) for j in range(w.shape[0]) for c in range(w.shape[1])]
        self.store.put(name, self.spark.createDataFrame(
            rows, "feature string, component int, weight double"))

    def rank_search(self, grid=RANK_GRID) -> DataFrame:
        """Five-fold CV accuracy of logistic regression per SVD rank (stored).

        The models of all folds and ranks are fitted in the same passes over the posts. Their scores
        are sums over a post's features, so no projected posts are stored.
        """
        def build():
            folds = range(self.study.params.n_folds)
            models, spaces = [(f, r) for f in folds for r in grid], []
            for f in folds:
                whole = self.components(max(grid), holdout=f)[1]
                spaces += [Space(whole.weights[:, :r], whole.count, whole.mean[:r], whole.variance[:r], orthogonal=True) for r in grid]
            # A post's group is twice its fold, plus its label.
            group = np.arange(2 * len(folds))[:, None]
            held = group // 2 == np.array([f for f, _ in models])
            rows = sparse_rows(self.train(), 2 * F.col("fold") + F.col("label"))
            rows = held_rows(rows, self.model_posts().where("split = 'train'").count())
            fitted = fit_together(rows, spaces, np.where(held, -1, group % 2))
            right, asked = right_answers(rows, fitted, np.where(held, group % 2, -1))
            rows.unpersist()
            means = (right / np.maximum(asked, 1)).reshape(len(folds), len(grid)).mean(axis=0)
            table = [(int(r), float(a)) for r, a in zip(grid, means)]
            best = max(table, key=lambda t: (t[1], -t[0]))[0]
            return self.spark.createDataFrame(
                [(r, a, r == best) for r, a in table],
                "n_components int, mean_accuracy double, chosen boolean")
        return self.store.get("svd_rank_search", build)

    def chosen_rank(self) -> int:
        return self.rank_search().where("chosen").first()["n_components"]


def _metrics_table(preds: DataFrame) -> DataFrame:
    return ev.metric_rows(preds)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def cluster_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means feature of every post, fitted on training posts."""
    ms = ModelStudy(Study(spark, data_dir))
    return ms.model_frame().select("post_id", "split", "cluster")


def cluster_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training posts by cluster and label, zero cells included."""
    ms = ModelStudy(Study(spark, data_dir))
    train = ms.model_frame().where(F.col("split") == "train")
    counts = train.groupBy("cluster").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("label_0"),
        F.sum((F.col("label") == 1).cast("long")).alias("label_1"))
    spine = spark.range(len(CLUSTER_COLUMNS)).select(F.col("id").cast("int").alias("cluster"))
    return (spine.join(counts, "cluster", "left")
                 .select("cluster", F.coalesce("label_0", F.lit(0)).cast("long").alias("label_0"),
                         F.coalesce("label_1", F.lit(0)).cast("long").alias("label_1")))


SILHOUETTE_KS = tuple(range(2, 11))

def finished_kmeans(rows: DataFrame, k: int, seed: int, prediction: str):
    """K-means of the ``scaled`` column, iterated until its centres stay in place."""
    return KMeans(k=k, seed=seed, maxIter=NO_LIMIT, featuresCol="scaled", predictionCol=prediction).fit(rows)


def silhouette_sweep(spark: SparkSession, data_dir: str, ks=SILHOUETTE_KS) -> DataFrame:
    """Mean Euclidean silhouette of seeded k-means fits of the training posts, per k (stored).

    Features are the standardized base features the cluster feature uses;
    every k is fitted on the same scaled rows, and one tiled pass over all
    point pairs scores all k at once. The points stay sparse throughout.
    """
    ms = ModelStudy(Study(spark, data_dir))

    def build():
        base = ms.layout(with_clusters=False)
        train = assemble(ms.model_posts().where(F.col("split") == "train"), base, "base_features")
        scaler = PopulationScaler.fit(train, "base_features")
        scaled = scaler.transform(train, "base_features").select("post_id", "scaled").cache()
        assigned = scaled
        for k in ks:
            model = finished_kmeans(scaled, k, ms.study.params.seed, f"_k{k}")
            assigned = model.transform(assigned)
        points = ms.store.put("cluster_sweep_points", assigned.select(
            "post_id", F.col("scaled").alias("x"),
            F.array(*[F.col(f"_k{k}") for k in ks]).alias("clusters")))
        scaled.unpersist()
        scores = silhouette.silhouettes(points, list(ks))
        k_of = F.array(*[F.lit(k) for k in ks])
        return scores.select(F.element_at(k_of, F.col("clustering") + 1).cast("int").alias("k"),
                             "silhouette", F.lit("euclidean").alias("metric"))
    return ms.store.get("silhouette_sweep", build).orderBy("k")


def assemble_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model input: one row per post and non-zero named feature (stored)."""
    ms = ModelStudy(Study(spark, data_dir))
    return ms.model_input().select("post_id", "split", "label", "feature", "value")


def truncated_svd(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Every post's scaled features projected on the top-k training singular vectors."""
    ms = ModelStudy(Study(spark, data_dir))
    proj = ms.svd(k)
    projected = proj.project(ms.features(), ms.layout(True), "components")
    return projected.select("post_id", F.posexplode("components").alias("component", "value")) \
                    .select("post_id", F.col("component").cast("int"), "value")


def _report(ms: ModelStudy, preds: DataFrame, name: str) -> DataFrame:
    stored = ms.store.put(f"predictions/{name}", preds)
    metrics = _metrics_table(stored)
    return ms.store.put(f"metrics/{name}", metrics)


def logistic_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of L2 logistic regression on all scaled features."""
    ms = ModelStudy(Study(spark, data_dir))
    model, scaler = ms.baseline()
    preds = predictions_of(model, scaler.transform(ms.test()), "logistic_baseline")
    return _report(ms, preds, "logistic_baseline")


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The baseline's k features with the largest absolute coefficient."""
    ms = ModelStudy(Study(spark, data_dir))
    path = ms.store.path("models/logistic_baseline")
    from pyspark.ml.classification import LogisticRegressionModel
    stored = try_read(spark, path + "/data")
    model = LogisticRegressionModel.load(path) if stored is not None else ms.baseline()[0]
    names = ms.layout(True).names
    coefs = model.coefficients.toArray()
    df = spark.createDataFrame([(n, float(c)) for n, c in zip(names, coefs)],
                               "feature string, coefficient double")
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature"))
    return (df.orderBy(F.abs("coefficient").desc(), F.col("feature")).limit(k)
              .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "coefficient"))


def svd_rank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV accuracy of logistic regression on 80..120 SVD components (stored)."""
    return ModelStudy(Study(spark, data_dir)).rank_search()


def logistic_svd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of logistic regression on SVD components at the chosen rank."""
    ms = ModelStudy(Study(spark, data_dir))
    rank = ms.chosen_rank()
    test = ms.model_frame().where(F.col("split") == "test")
    preds = weighted_predictions(ms.svd_logistic(rank), ms.layout(True), test, "logistic_svd")
    out = _report(ms, preds, "logistic_svd")
    ms.store.put("models/logistic_svd_rank", spark.createDataFrame([(rank,)], "rank int"))
    return out


__all__ = ["ModelStudy", "assemble_model_input", "cluster_feature", "cluster_label_crosstab",
           "logistic_baseline_report", "logistic_svd_report", "svd_rank_search", "top_coefficients",
           "truncated_svd"]
