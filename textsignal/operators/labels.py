"""Daily direction labels and the as-of join that gives them to posts.

A post takes the label of the latest trading day on or before the New York
date of its shifted time. Trading-day labels are expanded to every
calendar day they cover, so the as-of join becomes an equi-join on a date.
The expanded calendar has one row per symbol and day of the price span:
it grows with the calendar, never with the number of posts, which is what
makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.time import local_date, local_midnight, shift_hours

# Above this many calendar rows the label calendar is joined by shuffle.
MAX_BROADCAST_CALENDAR_ROWS = 5_000_000

# Drops replies to others: an "@" followed later on the same line by ":".
REPLY_PATTERN = r"(?d)@.*:"


def clean_prices(prices: DataFrame, symbol: str | None = None) -> DataFrame:
    """Drop null and NaN closes and collapse repeated rows."""
    out = prices.where(F.col("close").isNotNull() & ~F.isnan("close"))
    if symbol is not None:
        out = out.where(F.col("symbol") == F.lit(symbol))
    return out.select("symbol", "trade_date", "close").dropDuplicates(["symbol", "trade_date"])


def price_series(prices: DataFrame, symbol: str) -> DataFrame:
    """One symbol's clean closes, each day stamped at New York midnight."""
    return (clean_prices(prices, symbol)
            .withColumn("day_start", local_midnight(F.col("trade_date"))))


def label_trading_days(prices: DataFrame) -> DataFrame:
    """Label 1 when a close is at or above the previous trading day's, else 0.

    The first day of a symbol has no change and gets 0. The window is
    partitioned by symbol; the price table has one row per symbol and day.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    change = F.col("close") - F.lag("close").over(w)
    return (clean_prices(prices)
            .withColumn("change", change)
            .withColumn("label", F.when(F.col("change") >= 0, 1).otherwise(0)))


def label_calendar(day_labels: DataFrame, direction: str = "backward") -> tuple[DataFrame, _dt.date, _dt.date, int]:
    """Expand trading-day labels to every calendar day they govern.

    Backward: a label covers its day up to the day before the symbol's next
    trading day; each symbol's last label runs to the latest trading day of
    any symbol, and later dates are clamped onto that day by the caller.
    Forward: a label covers the days after the previous trading day up to
    its own; dates before the earliest trading day are clamped onto it.

    Returns the calendar ``(symbol, day, label_date, label)``, the first and
    last trading days over all symbols, and the calendar's row count.
    """
    span = day_labels.agg(F.min("trade_date"), F.max("trade_date"),
                          F.countDistinct("symbol")).first()
    first_day, last_day, n_symbols = span[0], span[1], span[2]
    w = Window.partitionBy("symbol").orderBy("trade_date")
    if direction == "backward":
        nxt = F.lead("trade_date").over(w)
        start = F.col("trade_date")
        end = F.coalesce(F.date_sub(nxt, 1), F.lit(last_day))
    elif direction == "forward":
        prev = F.lag("trade_date").over(w)
        start = F.coalesce(F.date_add(prev, 1), F.lit(first_day))
        end = F.col("trade_date")
    else:
        raise ValueError(f"direction must be 'backward' or 'forward', not {direction!r}")
    calendar = (day_labels.select("symbol", "trade_date", "label",
                                  start.alias("_start"), end.alias("_end"))
                .select("symbol", F.explode(F.sequence("_start", "_end")).alias("day"),
                        F.col("trade_date").alias("label_date"), "label"))
    n_rows = ((last_day - first_day).days + 1) * n_symbols if first_day else 0
    return calendar, first_day, last_day, n_rows


def kept_posts(posts: DataFrame, reply_pattern: str = REPLY_PATTERN) -> DataFrame:
    """Posts with text (empty text stays) that are not replies to others."""
    return posts.where(F.col("text").isNotNull() & ~F.col("text").rlike(reply_pattern))


def label_posts(posts: DataFrame, day_labels: DataFrame, *, shift: int = 3,
                start: _dt.datetime | None = _dt.datetime(2015, 6, 16),
                direction: str = "backward", by_symbol: bool = False) -> DataFrame:
    """As-of join of posts to daily labels on the New York date of shifted time.

    Adds ``shifted_at``, ``label_date`` and ``label`` (and ``symbol`` when
    ``by_symbol``); posts with no governing trading day drop out. The start
    cut on ``shifted_at`` is applied after labelling, so the label of a post
    never depends on it.
    """
    calendar, first_day, last_day, n_rows = label_calendar(day_labels, direction)
    if first_day is None:
        calendar = calendar.limit(0)
    shifted = posts.withColumn("shifted_at", shift_hours(F.col("created_at"), shift))
    day = local_date(F.col("shifted_at"))
    if first_day is not None:
        day = F.least(day, F.lit(last_day)) if direction == "backward" else F.greatest(day, F.lit(first_day))
    shifted = shifted.withColumn("_day", day)
    if not by_symbol:
        calendar = calendar.drop("symbol")
    right = F.broadcast(calendar) if n_rows <= MAX_BROADCAST_CALENDAR_ROWS else calendar
    labelled = shifted.join(right, shifted["_day"] == right["day"]).drop("_day", "day")
    if start is not None:
        labelled = labelled.where(F.col("shifted_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp"))
    return labelled
