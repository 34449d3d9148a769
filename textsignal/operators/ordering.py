"""Exact positions and running totals within groups, without hot tasks.

A window partitioned only by a low-cardinality group (a label, a model
name) sends each whole group to one task. ``ordered_positions`` instead
cuts every group into range buckets of the ordering key, numbers rows
inside each (group, bucket) and adds the sizes (and sums) of the earlier
buckets, taken from a small per-bucket table. The result is the same as a
global ``row_number()`` and running ``sum()`` per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a single (group, bucket) window may hold before groups are split. Rows may be
# wide (whole posts), and a task reads at least one bucket.
DEFAULT_ROWS_PER_BUCKET = 100_000


def ordered_positions(df: DataFrame, groups: Sequence[str], key: str,
                      tiebreak: Sequence[str] = (), descending: bool = False,
                      sums: Sequence[str] = (),
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      position_col: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``key`` then ``tiebreak``.

    ``key`` must be numeric (cast timestamps to microseconds first). For
    each column in ``sums``, ``cum_<name>`` is its running total up to and
    including the row. With ``descending`` the key is ordered high to low
    (tie-break columns stay ascending).
    """
    groups = list(groups)
    work = df
    if not groups:
        work = work.withColumn("_all", F.lit(0))
        groups = ["_all"]
    sign = -1.0 if descending else 1.0
    work = work.withColumn("_okey", F.col(key).cast("double") * F.lit(sign))

    largest = work.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    n_buckets = max(1, math.ceil(largest / rows_per_bucket))
    if n_buckets > 1:
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        bounds = work.groupBy(*groups).agg(
            F.percentile_approx("_okey", fractions, 10_000).alias("_bounds"))
        # One row per group holding n_buckets - 1 numbers: bounded by the
        # group count and the bucket count, never by the row count.
        work = (work.join(F.broadcast(bounds), groups, "left")
                    .withColumn("_bucket", F.expr("size(filter(_bounds, b -> b < _okey))"))
                    .drop("_bounds"))
    else:
        work = work.withColumn("_bucket", F.lit(0))

    order: list[Column] = [F.col(key).desc() if descending else F.col(key).asc()]
    order += [F.col(c).asc() for c in tiebreak]
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    work = work.withColumn("_local", F.row_number().over(w))
    for name in sums:
        work = work.withColumn(f"_lc_{name}", F.sum(name).over(running))

    if n_buckets > 1:
        per_bucket = work.groupBy(*groups, "_bucket").agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(s).alias(f"_t_{s}") for s in sums])
        before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = per_bucket.select(
            *groups, "_bucket",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
            *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_off_{s}")
              for s in sums])
        work = work.join(F.broadcast(offsets), groups + ["_bucket"])
        work = work.withColumn(position_col, (F.col("_off_n") + F.col("_local")).cast("long"))
        for s in sums:
            work = work.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.col(f"_lc_{s}"))
    else:
        work = work.withColumn(position_col, F.col("_local").cast("long"))
        for s in sums:
            work = work.withColumn(f"cum_{s}", F.col(f"_lc_{s}"))

    helpers = [c for c in work.columns if c.startswith("_") and c not in df.columns]
    return work.drop(*helpers)


def max_before(df: DataFrame, key: str, value: str, out_col: str = "prior_max",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add the largest ``value`` among rows whose ``key`` is strictly smaller.

    ``key`` must be an integral column (for instance microseconds). Rows are
    cut into range buckets of ``key``; within a bucket a range window gives
    the maximum over strictly smaller keys, and a small per-bucket table
    carries the maximum of all earlier buckets. Equal keys always share a
    bucket, so "strictly smaller" holds across bucket edges too.
    """
    n = df.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets > 1:
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        bounds = df.agg(F.percentile_approx(key, fractions, 10_000)).first()[0]
        work = df.withColumn("_bucket", F.size(F.filter(
            F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(key))))
    else:
        work = df.withColumn("_bucket", F.lit(0))
    per_bucket = work.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy("_bucket").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    out = (work.join(F.broadcast(carried), "_bucket")
               .withColumn(out_col, F.greatest(F.max(value).over(within), F.col("_carry"))))
    return out.drop("_bucket", "_carry")
