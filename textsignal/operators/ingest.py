"""Archive ingest: parse posting times, quarantine bad rows, deduplicate.

The archive repeats rows (exact repeats, and copies with a new id posted a
day or two later). Deduplication groups rows by their content columns,
whatever their ids and times, and keeps the earliest row of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.functions.time import parse_post_timestamp

# The content columns that make two archive rows the same post.
DEDUPE_KEYS = ("account_id", "text", "truncated", "is_quote_status", "retweeted",
               "retweet_count", "favorite_count")

FLAG_COLUMNS = ("truncated", "is_quote_status", "retweeted")

CLEAN_POST_COLUMNS = ("post_id", "account_id", "created_at", "text", "truncated",
                      "is_quote_status", "retweeted", "retweet_count", "favorite_count")


def parse_archive(archive: DataFrame) -> DataFrame:
    """Add ``posted_at``, the parsed posting instant (null when unparseable)."""
    return archive.withColumn("posted_at", parse_post_timestamp(F.col("created_at")))


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Archive rows whose posting time is missing or does not parse."""
    return parsed.where(F.col("posted_at").isNull()).drop("posted_at")


def dedupe_posts(parsed: DataFrame, keys: Sequence[str] = DEDUPE_KEYS) -> DataFrame:
    """Keep one row per content group: earliest posting time, then smallest id.

    ``groupBy`` treats nulls as equal, so rows whose text is null group
    together as the dedupe rule wants. The aggregate runs partially on the
    map side, so a hot group is combined before the shuffle.
    """
    keys = list(keys)
    kept = (parsed.where(F.col("posted_at").isNotNull())
                  .groupBy(*keys)
                  .agg(F.min(F.struct("posted_at", "post_id")).alias("_first")))
    out = kept.select(
        F.col("_first.post_id").alias("post_id"),
        F.col("account_id"),
        F.col("_first.posted_at").alias("created_at"),
        F.col("text"),
        *[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS],
        F.col("retweet_count"),
        F.col("favorite_count"),
    )
    return out


def duplicate_groups(parsed: DataFrame, keys: Sequence[str] = DEDUPE_KEYS) -> DataFrame:
    """Groups of two or more parseable rows that deduplication collapses."""
    return (parsed.where(F.col("posted_at").isNotNull())
                  .groupBy(*keys)
                  .agg(F.min(F.struct("posted_at", "post_id")).alias("_first"),
                       F.count(F.lit(1)).alias("rows"),
                       F.countDistinct("post_id").alias("distinct_ids"),
                       F.min("posted_at").alias("first_at"),
                       F.max("posted_at").alias("last_at"))
                  .where(F.col("rows") >= 2)
                  .select(F.col("_first.post_id").alias("kept_post_id"), "rows",
                          "distinct_ids", "first_at", "last_at"))


def account_daily_activity(posts: DataFrame) -> DataFrame:
    """Posts per account and UTC day, with the first and last posting times.

    Partial aggregation combines a prolific account's rows in each map task,
    so its share of the data does not become one oversized shuffle block.
    """
    return (posts.groupBy("account_id", F.to_date("created_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.min("created_at").alias("first_at"),
                      F.max("created_at").alias("last_at")))


def approx_distinct_accounts_daily(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact posts and estimated distinct accounts per UTC day (HyperLogLog++)."""
    return (posts.groupBy(F.to_date("created_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.approx_count_distinct("account_id", rsd).alias("accounts_est")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, type and non-null count of every top-level column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return (counts.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e"))
                  .select("e.column", "e.type", "rows", "e.non_null"))
