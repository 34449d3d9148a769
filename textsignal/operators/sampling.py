"""Stratified train/test split and stratified cross-validation folds.

Both are exact per-label orderings computed with ``ordered_positions``, so
they do not depend on partitioning, and the two labels are not two tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.operators.ordering import ordered_positions


def test_quotas(label_counts: dict[int, int], test_share: float = 0.3) -> dict[int, int]:
    """Test posts per label: ceil(share * N) split by largest remainder.

    Each label gets the floor of its proportional share; leftover units go
    to the largest fractional parts, ties to the lower label.
    """
    total = sum(label_counts.values())
    n_test = math.ceil(round(test_share * total, 9))
    labels = sorted(label_counts)
    exact = {lab: n_test * label_counts[lab] / total if total else 0 for lab in labels}
    quota = {lab: math.floor(exact[lab]) for lab in labels}
    left = n_test - sum(quota.values())
    order = sorted(labels, key=lambda lab: (-(exact[lab] - quota[lab]), lab))
    for lab in order[:left]:
        quota[lab] += 1
    return quota


def stratified_split(posts: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Assign each post ``split`` 'train' or 'test', keeping label shares.

    Posts are ordered within their label by a seeded hash of ``post_id``;
    the first quota of each label goes to test. The hash makes the choice
    pseudo-random and independent of partitioning and cluster size.
    """
    counts = {r["label"]: r["count"] for r in posts.groupBy("label").count().collect()}
    quota = test_quotas(counts, test_share)
    keyed = posts.withColumn("_h", F.xxhash64(F.lit(seed), F.col("post_id")))
    ranked = ordered_positions(keyed, ["label"], "_h", tiebreak=["post_id"])
    limit = F.lit(0)
    for lab, q in quota.items():
        limit = F.when(F.col("label") == lab, F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("position") <= limit, "test").otherwise("train")) \
                 .drop("_h", "position")


def assign_folds(train: DataFrame, n_folds: int = 5, order_col: str = "shifted_at") -> DataFrame:
    """Cut each label's posts, ordered by time then id, into consecutive folds.

    With n posts of a label the first ``n mod k`` folds get one post more.
    """
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    keyed = train.withColumn("_t", F.unix_micros(order_col))
    ranked = ordered_positions(keyed, ["label"], "_t", tiebreak=["post_id"])
    n = F.lit(0)
    for lab, c in counts.items():
        n = F.when(F.col("label") == lab, F.lit(c)).otherwise(n)
    q = F.floor(n / n_folds)
    r = n - q * n_folds
    p = F.col("position") - 1
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_t", "position")
