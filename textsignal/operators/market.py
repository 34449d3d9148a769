"""Posts next to price changes: leads and lags of activity, and gains of acting on calls."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.time import local_date, session_date, shift_hours
from textsignal.operators.labels import MAX_BROADCAST_CALENDAR_ROWS, label_calendar
from textsignal.operators.summaries import add_style_counts

ACTIVITY = ("posts", "all_caps", "exclamations", "hashtags", "mentions")
LAGS = range(-5, 6)


def small(calendar: DataFrame, n_rows: int) -> DataFrame:
    """The calendar, marked for broadcast if its size allows."""
    return F.broadcast(calendar) if n_rows <= MAX_BROADCAST_CALENDAR_ROWS else calendar


def trading_day_activity(posts: DataFrame, day_labels: DataFrame, *, shift: int = 3,
                         start: _dt.datetime = _dt.datetime(2015, 6, 16)) -> DataFrame:
    """Posts and style counts summed over the posts that each symbol's trading day labels.

    Posts are summed per calendar day before they meet the symbols, so they are
    neither copied per symbol nor shuffled.
    """
    calendar, _, last_day, n_rows = label_calendar(day_labels)
    shifted = shift_hours(F.col("created_at"), shift)
    recent = posts.where(shifted >= F.lit(start.isoformat(sep=" ")).cast("timestamp"))
    daily = add_style_counts(recent.withColumn("posts", F.lit(1))).groupBy(
        F.least(local_date(shifted), F.lit(last_day)).alias("day")).agg(*[F.sum(c).alias(c) for c in ACTIVITY])
    return daily.join(small(calendar, n_rows), "day").groupBy("symbol", F.col("label_date").alias("trade_date")).agg(
        *[F.sum(c).alias(c) for c in ACTIVITY])


def lead_lag(activity: DataFrame, day_labels: DataFrame, lags: Iterable[int] = LAGS) -> DataFrame:
    """Correlation of activity with the price change some trading days later (earlier if negative).

    Activity is taken per calendar day until the next trading day, from the first to the
    last day with posts. The last trading day has no next one and hence no activity.
    """
    in_order = Window.partitionBy("symbol").orderBy("trade_date")
    days = day_labels.select("symbol", "trade_date", "change", F.row_number().over(in_order).alias("n"),
                             F.date_diff(F.lead("trade_date").over(in_order), "trade_date").alias("length"))
    spans = activity.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    inside = F.col("trade_date").between(F.col("first"), F.col("last"))
    measures = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"),
                 F.when(inside, F.coalesce(F.col(c), F.lit(0)) / F.col("length")).alias("value")) for c in ACTIVITY]))
    values = (days.join(spans, "symbol").join(activity, ["symbol", "trade_date"], "left")
              .select("symbol", "n", measures.alias("m"))
              .select("symbol", "m.*", "n", F.explode(F.array(*map(F.lit, lags))).alias("lag")))
    later = days.select("symbol", F.col("n").alias("at"), "change")
    pairs = values.withColumn("at", F.col("n") + F.col("lag")).join(later, ["symbol", "at"], "left")
    both = F.col("value").isNotNull() & F.col("change").isNotNull()
    x, y = F.when(both, F.col("value")), F.when(both, F.col("change"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy("symbol", "measure", "lag").agg(
        F.count(x).alias("pairs"), F.when(varies, correlation).alias("correlation"))


def backtest(scores: DataFrame, posts: DataFrame, days: DataFrame) -> DataFrame:
    """Follow each day's call into the next session, and compare with always holding.

    ``days`` are one symbol's labelled trading days. A post counts for the first session
    that ends at or after it, so no later post alters a call. A day's mean score above
    one half is a call up, any other a call down; it earns the following day's change or its negative.
    Running sums go over a model's trading days, whose number doesn't grow with the posts.
    """
    calendar, first_day, _, n_rows = label_calendar(days, "forward")
    day = F.greatest(session_date(F.col("created_at")), F.lit(first_day))
    placed = posts.select("post_id", day.alias("day")).join(
        small(calendar.select("day", "label_date"), n_rows), "day").select("post_id", "label_date")
    in_order = Window.orderBy("trade_date").partitionBy("symbol")
    following = days.select(F.col("trade_date").alias("label_date"), F.lead("change").over(in_order).alias("change"),
                            F.lead("label").over(in_order).alias("label")).where(F.col("change").isNotNull())
    is_up = F.col("mean_score") > 0.5 + 1e-9
    calls = (scores.select("model", "post_id", "score").join(placed, "post_id")
             .groupBy("model", "label_date").agg(F.avg("score").alias("mean_score")).join(following, "label_date")
             .withColumn("gain", F.when(is_up, F.col("change")).otherwise(-F.col("change"))))
    so_far = Window.partitionBy("model").orderBy("label_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = calls.withColumn("sum", F.sum("gain").over(so_far))
    drops = sums.withColumn("drop", F.greatest(F.max("sum").over(so_far), F.lit(0.0)) - F.col("sum"))
    return drops.groupBy("model").agg(
        F.count("*").alias("calls"), F.count_if(is_up == (F.col("label") == 1)).alias("hits"),
        F.sum("gain").alias("points"), F.sum("change").alias("hold_points"), F.max("drop").alias("drawdown"))
