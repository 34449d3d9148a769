"""Classifier evaluation over a predictions table.

Every function takes rows ``(model, post_id, label, prediction, score)``
and groups by ``model``. Counting metrics are single partial aggregates.
ROC work first collapses rows to one row per (model, distinct score), then
orders those with ``ordered_positions`` so that no model's curve has to fit
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.operators.ordering import ordered_positions

ENSEMBLE_MEMBERS = ("elastic_net", "decision_tree", "random_forest", "adaboost",
                    "gradient_boosting")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _is(c: str, v: int) -> Column:
    return (F.col(c) == v).cast("long")


def accuracy_by_model(scores: DataFrame) -> DataFrame:
    """Rows, correct predictions and accuracy per model."""
    return (scores.groupBy("model")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
                  .withColumn("accuracy", F.col("correct") / F.col("rows")))


def confusion_counts(scores: DataFrame) -> DataFrame:
    """One row per model with the four confusion cells as columns."""
    return scores.groupBy("model").agg(*[
        F.sum(_is("label", a) * _is("prediction", p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Actual by predicted counts per model, zero cells included."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"),
                 F.col(f"c{a}{p}").alias("n"))
        for a in (0, 1) for p in (0, 1)]))
    return (confusion_counts(scores).select("model", cells.alias("c"))
            .select("model", "c.label", "c.prediction", F.col("c.n").cast("long").alias("n")))


def _class_metrics(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support columns from confusion cells."""
    out = cm
    for c, o in ((0, 1), (1, 0)):
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        out = (out.withColumn(f"precision_{c}", _ratio(tp, tp + fp))
                  .withColumn(f"recall_{c}", _ratio(tp, tp + fn))
                  .withColumn(f"support_{c}", tp + fn))
        p, r = F.col(f"precision_{c}"), F.col(f"recall_{c}")
        out = out.withColumn(f"f1_{c}", _ratio(2 * p * r, p + r))
    total = F.col("support_0") + F.col("support_1")
    out = out.withColumn("rows", total)
    for m in ("precision", "recall", "f1"):
        out = (out.withColumn(f"macro_{m}", (F.col(f"{m}_0") + F.col(f"{m}_1")) / 2)
                  .withColumn(f"weighted_{m}", _ratio(F.col(f"{m}_0") * F.col("support_0")
                                                      + F.col(f"{m}_1") * F.col("support_1"), total)))
    return out.withColumn("accuracy", _ratio(F.col("c00") + F.col("c11"), total))


def classification_report(scores: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted means."""
    m = _class_metrics(confusion_counts(scores))

    def row(name: str, prefix: str | None, suffix: str | None, support: str) -> Column:
        def pick(metric: str) -> Column:
            return F.col(f"{metric}_{suffix}") if suffix is not None else F.col(f"{prefix}_{metric}")
        return F.struct(F.lit(name).alias("class"), pick("precision").alias("precision"),
                        pick("recall").alias("recall"), pick("f1").alias("f1"),
                        F.col(support).cast("long").alias("support"))

    rows = F.explode(F.array(row("0", None, "0", "support_0"), row("1", None, "1", "support_1"),
                             row("macro avg", "macro", None, "rows"),
                             row("weighted avg", "weighted", None, "rows")))
    return m.select("model", rows.alias("r")).select("model", "r.*")


def _score_counts(scores: DataFrame) -> DataFrame:
    """One row per (model, distinct score) with positive and negative counts."""
    return scores.groupBy("model", "score").agg(
        F.sum(_is("label", 1)).alias("pos"), F.sum(_is("label", 0)).alias("neg"))


def _class_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC area per model, ties counting half; null when a class is absent.

    Area = sum over scores of pos(s) * (negatives below s + neg(s) / 2) / (P N).
    """
    counts = _score_counts(scores)
    ranked = ordered_positions(counts, ["model"], "score", sums=["neg"])
    partial = ranked.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return partial.select("model", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("_u") / (F.col("P") * F.col("N"))).alias("auc"))


def roc_auc_binned(scores: DataFrame, doublings: int = 9) -> DataFrame:
    """ROC area per model from score histograms whose bins hold about equally many rows.

    Pairs in different bins are ordered exactly; pairs within a bin count half, as ties. The
    bins' borders are 2^``doublings`` - 1 approximate quantiles of the model's own scores, each a bin by
    itself, so a bin of several scores holds about one row in 2^``doublings``. Of the two classes one
    has at least half of the rows, which bounds the error by about 2^-``doublings``, wherever the scores crowd.
    """
    n = 2 ** doublings
    borders = scores.groupBy("model").agg(
        F.percentile_approx("score", [i / n for i in range(1, n)], 20 * n).alias("borders"))
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(doublings))])
    # Binary search: how many borders lie below the score.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("borders", at + step - 1) < F.col("score"), at + step).otherwise(at))
    scores = scores.join(F.broadcast(borders), "model").withColumn("below", below)
    b = 2 * F.col("below") + F.coalesce(F.get("borders", F.col("below")) == F.col("score"), F.lit(False)).cast("int")
    hist = scores.groupBy("model", b.alias("bin")).agg(
        F.sum(_is("label", 1)).alias("pos"), F.sum(_is("label", 0)).alias("neg"))
    w = Window.partitionBy("model").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_below", F.sum("neg").over(w) - F.col("neg"))
    agg = hist.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select("model", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                      F.col("_u") / (F.col("P") * F.col("N"))).alias("auc_est"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """ROC points per model: the origin, then one point per distinct score, thinned.

    Scores are visited from high to low; ``fp``/``tp`` count rows scoring at
    or above the threshold. A point is dropped when the step to it equals the
    step from it to the next point. Only then the origin comes in front, so the first score
    always keeps its point. Neighbours are found by joining on position +-1, not by
    an unpartitioned window.
    """
    counts = _score_counts(scores)
    totals = _class_totals(counts).where((F.col("P") > 0) & (F.col("N") > 0))
    ranked = ordered_positions(counts, ["model"], "score", descending=True, sums=["pos", "neg"])
    pts = ranked.select("model", F.col("position").alias("i"), F.col("score").alias("threshold"),
                        F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"))
    prev = pts.select("model", (F.col("i") + 1).alias("i"), F.col("fp").alias("pfp"),
                      F.col("tp").alias("ptp"))
    nxt = pts.select("model", (F.col("i") - 1).alias("i"), F.col("fp").alias("nfp"),
                     F.col("tp").alias("ntp"))
    joined = pts.join(prev, ["model", "i"], "left").join(nxt, ["model", "i"], "left")
    same_step = ((F.col("fp") - F.col("pfp") == F.col("nfp") - F.col("fp"))
                 & (F.col("tp") - F.col("ptp") == F.col("ntp") - F.col("tp")))
    kept = joined.where(~F.coalesce(same_step, F.lit(False))).join(F.broadcast(totals), "model")
    numbered = ordered_positions(kept, ["model"], "i", position_col="point").select(
        "model", F.col("point").cast("int").alias("point"), "threshold",
        (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = totals.select("model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(numbered)


def model_comparison(scores: DataFrame) -> DataFrame:
    """Side-by-side accuracy, ROC area and class-1 quality per model, ranked."""
    m = _class_metrics(confusion_counts(scores)).select(
        "model", "rows", "accuracy", "precision_1", "recall_1", "f1_1",
        F.col("macro_f1"))
    auc = roc_auc(scores).withColumnRenamed("auc", "roc_auc")
    out = m.join(auc, "model", "left")
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("model").asc()))
    return out.select("model", F.col("rows").cast("long").alias("rows"), "accuracy", "roc_auc",
                      "precision_1", "recall_1", "f1_1", "macro_f1", rank.cast("int").alias("rank"))


def daily_calls(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """One up or down call per model and trading day: the mean score of its posts against one half.

    Scores are matched to labelled posts by id; scores without such a post
    are left out. A mean counts as one half if it differs by rounding only.
    """
    days = labelled.select("post_id", "label_date", F.col("label").alias("true_label"))
    return (scores.select("model", "post_id", "score").join(days, "post_id").groupBy("model", "label_date")
            .agg(F.count("*").alias("posts"), F.avg("score").alias("mean_score"), F.max("true_label").alias("label"))
            .select("model", "label_date", "posts", "mean_score",
                    (F.col("mean_score") > 0.5 + 1e-9).cast("int").alias("prediction"), F.col("label").cast("int")))


def metric_rows(scores: DataFrame) -> DataFrame:
    """Long metrics table ``(model, metric, value)`` of one or more models."""
    m = _class_metrics(confusion_counts(scores)).join(roc_auc(scores), "model", "left")
    names = ["accuracy", "roc_auc"] + [f"{k}_{c}" for c in (0, 1)
                                       for k in ("precision", "recall", "f1", "support")]
    names += ["macro_f1", "weighted_f1"]
    cols = {n: F.col("auc") if n == "roc_auc" else F.col(n) for n in names}
    entries = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), c.cast("double").alias("value"))
                                  for n, c in cols.items()]))
    return m.select("model", entries.alias("e")).select("model", "e.metric", "e.value")


def ensemble_weights(scores: DataFrame, members: Sequence[str] = ENSEMBLE_MEMBERS) -> DataFrame:
    """Each member's accuracy over the sum of the members' accuracies."""
    acc = (accuracy_by_model(scores.where(F.col("model").isin(list(members))))
           .select("model", "accuracy"))
    return acc.withColumn("weight", F.col("accuracy") / F.sum("accuracy").over(Window.partitionBy()))


def soft_vote(scores: DataFrame, weights: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Weighted sum of member scores per post, for posts every member scored.

    ``weights`` has one row per member; it is broadcast, so the vote is one
    aggregation by post with no join shuffle of the scores.
    """
    n_members = weights.count()
    voted = (scores.join(F.broadcast(weights.select("model", "weight")), "model")
                   .groupBy("post_id")
                   .agg(F.first("label").alias("label"),
                        F.sum(F.col("weight") * F.col("score")).alias("score"),
                        F.count(F.lit(1)).alias("_members"))
                   .where(F.col("_members") == n_members))
    return voted.select("post_id", "label", "score",
                        (F.col("score") > threshold).cast("int").alias("prediction"))
