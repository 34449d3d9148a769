"""Exploratory summaries of labelled posts: volumes, shares, statistics, histograms.

Each summary is one lazy aggregate over the labelled posts. Calendar spines
(every day or hour between the first and the last post) are generated with
``sequence``; their size follows the time span, not the post count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.style import style_columns
from textsignal.functions.time import shift_hours

STYLE_NAMES = ("all_caps", "exclamations", "hashtags", "mentions", "words")
HISTOGRAM_MEASURES = ("daily_posts", "all_caps", "exclamations", "hashtags", "mentions")


def add_style_counts(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the five style counts of the raw text."""
    return posts.withColumns(style_columns(F.col(text_col)))


def style_counts_by_label(styled: DataFrame) -> DataFrame:
    """Posts and summed style counts per label."""
    return styled.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(c).cast("long").alias(c) for c in STYLE_NAMES])


def daily_activity_by_direction(styled: DataFrame) -> DataFrame:
    """Per label date: its label, posts it labels and their summed style counts."""
    return styled.groupBy("label_date").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(c).cast("long").alias(c) for c in STYLE_NAMES])


def engagement_by_direction(labelled: DataFrame) -> DataFrame:
    """Mean repost and like counts, and the largest like count, per label."""
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("retweet_count").alias("mean_retweets"),
        F.avg("favorite_count").alias("mean_favorites"),
        F.max("favorite_count").alias("max_favorites"))


def label_balance(labelled: DataFrame) -> DataFrame:
    """Posts per label and each label's share of all posts."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def resample_daily(labelled: DataFrame, ts_col: str = "shifted_at") -> DataFrame:
    """Posts per UTC day of ``ts_col``, with zero rows for empty days."""
    counts = labelled.groupBy(F.to_date(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("posts"))
    spine = counts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return (spine.join(counts, "day", "left")
                 .select("day", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def resample_hourly(labelled: DataFrame, ts_col: str = "shifted_at") -> DataFrame:
    """Posts per UTC hour of ``ts_col``, with zero rows for empty hours."""
    counts = (labelled.groupBy(F.date_trunc("hour", ts_col).alias("hour_start"))
                      .agg(F.count(F.lit(1)).alias("posts")))
    spine = counts.agg(F.explode(F.sequence(F.min("hour_start"), F.max("hour_start"),
                                            F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return (spine.join(counts, "hour_start", "left")
                 .select("hour_start", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def hour_of_day_share(hourly: DataFrame, hours_back: int = 8) -> DataFrame:
    """Posts and percentage share per hour of day on a clock ``hours_back`` behind."""
    by_hour = (hourly.groupBy(F.hour(shift_hours(F.col("hour_start"), -hours_back)).alias("hour"))
                     .agg(F.sum("posts").alias("posts")))
    spine = by_hour.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = spine.join(F.broadcast(by_hour), "hour", "left").select(
        "hour", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return joined.withColumn("share", 100.0 * F.col("posts") / total)


def measure_values(daily: DataFrame, styled: DataFrame,
                   measures: tuple[str, ...] = HISTOGRAM_MEASURES) -> DataFrame:
    """Long table ``(measure, value)``: daily volume and per-post style counts."""
    parts = []
    if "daily_posts" in measures:
        parts.append(daily.select(F.lit("daily_posts").alias("measure"),
                                  F.col("posts").cast("double").alias("value")))
    styles = [m for m in measures if m != "daily_posts"]
    if styles:
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
            for m in styles]))
        parts.append(styled.select(stacked.alias("m")).select("m.measure", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_stats(values: DataFrame) -> DataFrame:
    """Mean, exact median and maximum per measure.

    The median comes from a value histogram: ``(measure, value, count)``
    rows, numbered in value order. Its size is the number of distinct values
    (small for counts), so no task ever holds a whole measure's values.
    """
    hist = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("measure").orderBy("value")
    hist = (hist.withColumn("_upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_total", F.sum("n").over(Window.partitionBy("measure"))))
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2) + 1

    def covers(rank):
        return (F.col("_upto") - F.col("n") < rank) & (F.col("_upto") >= rank)

    med = hist.groupBy("measure").agg(
        F.max(F.when(covers(lo_rank), F.col("value"))).alias("_m1"),
        F.max(F.when(covers(hi_rank), F.col("value"))).alias("_m2"))
    stats = values.groupBy("measure").agg(F.avg("value").alias("mean"),
                                          F.max("value").alias("max"))
    return (stats.join(med, "measure")
                 .select("measure", "mean", ((F.col("_m1") + F.col("_m2")) / 2).alias("median"),
                         "max"))


def approx_summary_stats(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mean, approximate median (rank error at most 1/accuracy) and maximum."""
    return values.groupBy("measure").agg(
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_est"),
        F.max("value").alias("max"))


def density_histogram(values: DataFrame, divisors: Mapping[str, int] | None = None) -> DataFrame:
    """Equal-width density histogram per measure, empty bins included.

    A measure with maximum ``hi`` gets ``floor(hi / divisor)`` bins (at least
    one); the divisor is 2 for daily volume and 1 otherwise. Bins span
    ``[lo, hi]`` (widened by 0.5 each way when ``lo == hi``); the last bin is
    closed. ``density = n / (N * width)``, so densities integrate to 1.
    """
    divisors = dict(divisors or {"daily_posts": 2})
    divisor = F.lit(1)
    for m, d in divisors.items():
        divisor = F.when(F.col("measure") == m, F.lit(d)).otherwise(divisor)
    ranges = (values.groupBy("measure")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_lo0"),
                         F.max("value").alias("_hi0"))
                    .withColumn("_bins", F.greatest(F.floor(F.col("_hi0") / divisor), F.lit(1)).cast("int"))
                    .withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5)
                                        .otherwise(F.col("_lo0")))
                    .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5)
                                        .otherwise(F.col("_hi0"))))
    # One row per measure: broadcast to the values without a shuffle.
    binned = (values.join(F.broadcast(ranges.select("measure", "_lo", "_hi", "_bins")), "measure")
                    .withColumn("bin", F.least(
                        F.floor((F.col("value") - F.col("_lo")) * F.col("_bins")
                                / (F.col("_hi") - F.col("_lo"))),
                        F.col("_bins") - 1).cast("int"))
                    .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n")))
    spine = ranges.select("measure", "_n", "_lo", "_hi", "_bins",
                          F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    return (spine.join(binned, ["measure", "bin"], "left")
                 .select("measure", "bin",
                         (F.col("_lo") + F.col("bin") * width).alias("lo"),
                         (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                         (F.coalesce("n", F.lit(0)) / (F.col("_n") * width)).alias("density")))
