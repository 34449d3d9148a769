"""Corrected probabilities: what share of the posts with a given score had label 1?

The correction is isotonic: it never falls as the score rises, and among all
such assignments it has the least squared error. Neighbouring scores are
pooled wherever a higher one holds a smaller share of ones. Pooling a stretch
of scores first and the pooled stretches afterwards gives the same result, so
a model's scores are cut into ranges that are pooled in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.operators.ordering import ordered_positions

SCORES_PER_TASK = 500_000
BLOCKS = "model string, score_from double, score_to double, posts long, ones long, score_sum double"


def pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring blocks of one model until the share of ones rises strictly.

    Shares are compared as whole-number fractions, so equal ones always merge.
    """
    kept: list[list] = []
    for row in blocks.sort_values("score_from").itertuples(index=False):
        model, low, high, posts, ones, total = row
        while kept and kept[-1][4] * posts >= ones * kept[-1][3]:
            _, low, _, more_posts, more_ones, more_total = kept.pop()
            posts, ones, total = posts + more_posts, ones + more_ones, total + more_total
        kept.append([model, low, high, posts, ones, total])
    return pd.DataFrame(kept, columns=blocks.columns)


def calibration_table(scores: DataFrame, scores_per_task: int = SCORES_PER_TASK) -> DataFrame:
    """One row per model and corrected probability, with the scores that get it.

    What is left of the ranges meets in one task per model. That stays small: shares
    that rise strictly need ever larger blocks, so n posts leave at most about n^(2/3) of them.
    """
    counts = scores.groupBy("model", "score").agg(
        F.count("*").alias("posts"), F.sum(F.col("label").cast("long")).alias("ones"))
    ranges = F.floor((F.col("position") - 1) / scores_per_task).alias("range")
    blocks = ordered_positions(counts, ["model"], "score").select(
        "model", F.col("score").alias("score_from"), F.col("score").alias("score_to"), "posts", "ones",
        (F.col("score") * F.col("posts")).alias("score_sum"), ranges)
    parts = blocks.groupBy("model", "range").applyInPandas(lambda rows: pool(rows.drop(columns="range")), BLOCKS)
    return parts.groupBy("model").applyInPandas(pool, BLOCKS).select(
        "model", "score_from", "score_to", "posts", (F.col("score_sum") / F.col("posts")).alias("mean_score"),
        (F.col("ones") / F.col("posts")).alias("probability"))
