"""Where the archive's rows go: labelled for the study, or lost at one of its steps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.functions.time import local_date, shift_hours
from textsignal.operators.ingest import DEDUPE_KEYS
from textsignal.operators.labels import REPLY_PATTERN

# In the order in which the steps are taken.
OUTCOMES = ("bad_time", "duplicate", "full_text_only", "no_text", "mention_colon", "no_trading_day",
            "before_start", "labelled")


def archive_losses(parsed: DataFrame, day_labels: DataFrame, shift: int, start: _dt.datetime) -> DataFrame:
    """Rows per ``archive_year`` and ``outcome``, zeros included.

    Only the kept row of each dedupe group goes through the later steps; the
    number of duplicates is what remains of a year's rows. So each archive row is
    read once and combined on the map side, however large its group is.
    """
    first_day = day_labels.agg(F.min("trade_date")).first()[0]
    has_time = F.col("posted_at").isNotNull()
    rows = parsed.groupBy("archive_year").agg(F.count("*").alias("rows"), F.count_if(~has_time).alias("bad_time"))

    first = F.min(F.struct("posted_at", "post_id", "archive_year", F.col("full_text").isNull().alias("is_short")))
    kept = parsed.where(has_time).groupBy(*DEDUPE_KEYS).agg(first.alias("kept")).select("text", "kept.*")
    shifted = shift_hours(F.col("posted_at"), shift)
    no_day = F.lit(True) if first_day is None else local_date(shifted) < F.lit(first_day)
    outcome = (F.when(F.col("text").isNull() & ~F.col("is_short"), "full_text_only")
               .when(F.col("text").isNull(), "no_text")
               .when(F.col("text").rlike(REPLY_PATTERN), "mention_colon")
               .when(no_day, "no_trading_day")
               .when(shifted < F.lit(start.isoformat(sep=" ")).cast("timestamp"), "before_start")
               .otherwise("labelled"))
    later = OUTCOMES[2:]
    counted = kept.withColumn("outcome", outcome).groupBy("archive_year").agg(
        F.count("*").alias("kept"), *[F.count_if(F.col("outcome") == o).alias(o) for o in later])

    by_year = rows.join(counted, "archive_year", "left").fillna(0)
    by_year = by_year.withColumn("duplicate", F.col("rows") - F.col("bad_time") - F.col("kept"))
    pairs = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("rows")) for o in OUTCOMES]))
    return by_year.select("archive_year", pairs.alias("o")).select("archive_year", "o.outcome", "o.rows")
