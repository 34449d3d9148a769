"""Many-model fitting and clustering scores checked against brute-force versions."""

import tempfile
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textsignal.operators import distributed, features
from textsignal.plans import modeling
from textsignal.plans import study as plans_study
from textsignal.plans.modeling import finished_kmeans
from textsignal.plans.study import Study
from textsignal.sources.sinks import TableStore


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def _brute_tree(x, y, depth, min_split, entropy):
    """Leaf shares of every row by trying all splits of every node."""
    out = np.full(len(x), y.mean())
    if depth == 0 or len(y) < min_split or len(set(y)) < 2:
        return out

    def impurity(part):
        p = np.array([part.mean(), 1 - part.mean()])
        return len(part) * (-(p[p > 0] * np.log(p[p > 0])).sum() if entropy else 1 - (p ** 2).sum())
    splits = [(impurity(y[x[:, j] <= v]) + impurity(y[x[:, j] > v]), j, v)
              for j in range(x.shape[1]) for v in np.unique(x[:, j])[:-1]]
    if splits:
        _, j, v = min(splits)
        for side in (x[:, j] <= v, x[:, j] > v):
            out[side] = _brute_tree(x[side], y[side], depth - 1, min_split, entropy)
    return out


def test_sweep_fits_run_until_centres_stay(spark):
    from pyspark.ml.functions import array_to_vector
    rows = spark.range(3000).selectExpr("array(double(id)) AS x").select(array_to_vector("x").alias("scaled")).cache()
    model = finished_kmeans(rows, 10, 42, "cluster")
    assert model.summary.numIter > 20
    centres = np.sort(np.array(model.clusterCenters())[:, 0])
    points = np.arange(3000.0)
    nearest = np.abs(points[:, None] - centres).argmin(axis=1)
    assert centres == pytest.approx([points[nearest == i].mean() for i in range(10)], abs=1e-3)
    rows.unpersist()


def test_components_equal_a_singular_value_decomposition(spark, sf_small):
    from textsignal.plans import modeling
    from textsignal.plans.modeling import ModelStudy
    from textsignal.plans.study import Study
    ms = ModelStudy(Study(spark, sf_small))
    posts = ms.features().select("post_id", "split", "fold", "features").toPandas()
    x = np.stack([v.toArray() for v in posts["features"]])
    for holdout in (None, 2):
        rows = x[(posts["split"] == "train") & (posts["fold"] != (-1 if holdout is None else holdout))]
        spread = rows.std(axis=0)
        scale = np.where(rows.max(axis=0) > rows.min(axis=0), spread, 1.0)
        _, values, vectors = np.linalg.svd(rows / scale, full_matrices=False)
        fitted = ms.svd(12, holdout)
        assert np.allclose(fitted.singular_values, values[:12])
        assert np.allclose(np.abs(x @ fitted.weights()), np.abs(x / scale @ vectors[:12].T), atol=1e-6)
    got = {(r["post_id"], r["component"]): r["value"] for r in modeling.truncated_svd(spark, sf_small, k=4).collect()}
    expected = x @ ms.svd(4).weights()
    assert all(abs(got[i, c] - expected[n, c]) < 1e-8 for n, i in enumerate(posts["post_id"]) for c in range(4)
               if (posts["post_id"] == i).sum() == 1)


def test_models_fitted_in_shared_passes_equal_single_fits(spark, monkeypatch):
    from pyspark.sql import functions as F
    from textsignal.operators import sharedfits
    monkeypatch.setattr(sharedfits, "TOLERANCE", 1e-12)
    rng = np.random.default_rng(8)
    x = rng.poisson(1.0, (300, 4)) * np.array([1.0, 0.0, 5.0, 1.0])
    y, fold = (x[:, 0] + rng.logistic(size=300) > 1).astype(int), np.arange(300) % 2
    posts = spark.createDataFrame([(int(f), int(label), Vectors.dense(v) if i % 3 else Vectors.sparse(4, dict(enumerate(v))))
                                   for i, (f, label, v) in enumerate(zip(fold, y, x))], ["fold", "label", "features"])
    rows = sharedfits.sparse_rows(posts, 2 * F.col("fold") + F.col("label"))
    seen = [x[fold == f] for f in (1, 0)]
    spaces = [sharedfits.Space(np.ones(4), len(v), v.mean(axis=0), v.var(axis=0)) for v in seen]
    passes, one_pass = [], sharedfits.summed_slopes
    monkeypatch.setattr(sharedfits, "summed_slopes", lambda *a: passes.append(1) or one_pass(*a))
    fitted = sharedfits.fit_together(rows, spaces, np.array([[-1, 0], [-1, 1], [0, -1], [1, -1]]))
    assert len(passes) < 40
    right, asked = sharedfits.right_answers(rows, fitted, np.array([[0, -1], [1, -1], [-1, 0], [-1, 1]]))
    for f in (0, 1):
        own = posts.where(F.col("fold") != f)
        single = LogisticRegression(regParam=1 / own.count(), standardization=False, maxIter=1000, tol=1e-12).fit(own)
        assert fitted[:, f] == pytest.approx([*single.coefficients.toArray(), single.intercept], abs=1e-3)
        held = fold == f
        assert asked[f] == held.sum() and right[f] == ((x[held] @ fitted[:-1, f] + fitted[-1, f] > 0) == y[held]).sum()


def test_text_is_cleaned_in_parts_of_bounded_size(spark, sf_small, monkeypatch):
    monkeypatch.setattr(plans_study, "TEXT_TASK_ROWS", 100)
    study = Study(spark, sf_small, work_dir=tempfile.mkdtemp(prefix="text-"))
    per_file = study.post_tokens().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file < 200 < study.split().count()


@pytest.mark.parametrize("learner", ["KMeans", "LogisticRegression"])
def test_fits_read_rows_in_parts_of_bounded_size(spark, monkeypatch, learner):
    monkeypatch.setattr(distributed, "LEAST_TASK_ROWS", 100)
    parts = []

    class Watched(getattr(modeling, learner)):
        def fit(self, rows, *args):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows, *args)

    rows = [(i, i % 2, Vectors.dense([float(i % 2), float(i % 7)])) for i in range(400)]
    posts = spark.createDataFrame(rows, ["post_id", "label", "features"]).coalesce(1)
    if learner == "KMeans":
        monkeypatch.setattr(features, learner, Watched)
        fitted, clusters = features.ClusterFeature.fit(posts, features.PopulationScaler.fit(posts), starts=2)
        assert clusters.count() == 400 and sum(fitted.sizes) == 400
    else:
        monkeypatch.setattr(modeling, learner, Watched)
        study = SimpleNamespace(spark=spark, store=TableStore(spark, tempfile.mkdtemp(prefix="models-")))
        ms = modeling.ModelStudy(study)
        ms.train = lambda: posts
        assert ms.baseline()[0].coefficients.size == 2
    assert parts and min(parts) == min(4, spark.sparkContext.defaultParallelism) > 1


def test_feature_weights_score_like_a_model_on_components(spark, sf_small):
    ms = modeling.ModelStudy(Study(spark, sf_small))
    weights, proj, layout = ms.svd_logistic(80), ms.svd(80), ms.layout(True)
    train = proj.project_vector(ms.train(), layout, "components")
    exact = modeling.logistic(1.0, train.count(), features="components").setTol(1e-10).fit(train)
    want = {r["post_id"]: r["score"] for r in modeling.predictions_of(
        exact, proj.project_vector(ms.test(), layout, "components"), "x").collect()}
    test = ms.model_frame().where("split = 'test'")
    got = {r["post_id"]: r["score"] for r in modeling.weighted_predictions(weights, layout, test, "x").collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-3 for i in want)
