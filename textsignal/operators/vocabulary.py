"""Term counts, vocabulary, nouns, bag of words and frequent-term sketches.

Token rows are produced with ``posexplode`` over the clean token lists and
counted with partial aggregation, so a hot term ("great") is combined on the
map side before the shuffle. Lookups (vocabulary, noun list) have a size
bound from their parameter or lookup table and are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def token_rows(posts: DataFrame, tokens_col: str = "tokens",
               keep: Iterable[str] = ("post_id",)) -> DataFrame:
    """One row per token occurrence: the kept columns, ``pos`` and ``term``."""
    return posts.select(*keep, F.posexplode(tokens_col).alias("pos", "term"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Occurrences of every distinct term."""
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def term_frequency_by_label(tokens: DataFrame) -> DataFrame:
    """Occurrences per term and label, with the share of that label's tokens."""
    counts = tokens.groupBy("term", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("label").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "label").withColumn("share", F.col("n") / F.col("_total"))
            .select("term", "label", "n", "share"))


def top_by_count(counts: DataFrame, k: int, group: str | None = None) -> DataFrame:
    """The k terms with the largest n (ties: term in code point order), ranked from 1.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point. Without ``group`` this is a ``TakeOrderedAndProject`` top-k.
    """
    if group is None:
        top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
        return top.withColumn("rank", F.row_number().over(
            Window.orderBy(F.col("n").desc(), F.col("term").asc())).cast("int"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def build_vocabulary(counts: DataFrame, size: int = 2500) -> DataFrame:
    """The ``size`` most frequent terms, numbered ``idx`` 0, 1, ... in rank order."""
    top = top_by_count(counts, size)
    return top.select((F.col("rank") - 1).cast("int").alias("idx"), "term", "n")


def noun_rows(tokens: DataFrame, nouns: DataFrame) -> DataFrame:
    """Token rows whose term the lexicon tags as a singular noun."""
    return tokens.join(nouns.select("term").distinct(), "term", "left_semi")


def cloud_weights(counts: DataFrame, k: int, kind: str) -> DataFrame:
    """Top-k terms weighted by n over the largest n."""
    top = top_by_count(counts, k)
    return top.select(F.lit(kind).alias("kind"), "term", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def bag_of_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per post and vocabulary term present, the count of its tokens equal to it.

    The vocabulary is bounded by its size parameter and broadcast; tokens
    outside it fall away in the join before any shuffle.
    """
    vocab = F.broadcast(vocabulary.select("idx", "term"))
    return (tokens.join(vocab, "term")
                  .groupBy("post_id", "idx", "term")
                  .agg(F.count(F.lit(1)).cast("int").alias("n")))


def approx_term_frequency(tokens: DataFrame, report_share: float = 0.0009,
                          error_share: float = 0.0001) -> DataFrame:
    """Frequent terms with estimated counts, in bounded memory.

    Spark's mergeable frequent-item sketches have a fixed size, whatever number of terms there is.
    Every estimate lies in ``[n, n + error_share * N]``, where N is the number of tokens. Terms with an estimate of at
    least ``report_share * N`` are reported: with the defaults every term
    with n >= 0.0009 N, and none with n < 0.0008 N.

    Sketches are merged in two levels, so that no task takes in those of all others.
    """
    # A sketch with room for m items is off by at most 3.5 / m of all tokens.
    size = math.ceil(3.5 / error_share)
    groups = math.ceil(math.sqrt(tokens.rdd.getNumPartitions()))
    some = (tokens.groupBy((F.spark_partition_id() % groups).alias("group"))
            .agg(F.expr(f"approx_top_k_accumulate(term, {size})").alias("sketch"), F.count("*").alias("tokens")))
    # Grouping by a constant gives no row, and so no result, for no tokens.
    merged = some.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {size})").alias("sketch"), F.sum("tokens").alias("tokens"))
    # No more terms than this can reach the share.
    most = math.ceil(1 / (report_share - error_share))
    found = merged.select("tokens", F.expr(f"explode(approx_top_k_estimate(sketch, {most}))").alias("t"))
    return (found.where(F.col("t.count") >= F.lit(report_share) * F.col("tokens"))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("n_est")))
