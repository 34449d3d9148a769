"""The highest inner products of query vectors with all vectors of a table.

The vectors are ordered by length, longest first, and cut into slabs. All
queries meet the longest slab first; their k-th best score there is a floor
for the rest. No inner product exceeds the product of the two lengths, so a
query is sent only to the slabs that are long enough to reach its floor.

Within a slab the same bound is sharpened. Vectors are rotated onto the
singular vectors of the whole table, so that few components hold most of
their length. An inner product is then at most the sum over these components plus the
product of the lengths of what remains (Cauchy-Schwarz). Only pairs that
can still reach the floor are multiplied out, in whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.llm.integer_vectors import SCALE, matrix, whole_numbers
from textsignal.llm.shared import stored
from textsignal.operators.distributed import partition_sum, stack
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

SLAB = 8_192            # vectors that one task holds
QUERY_SLAB = 4_096      # queries that one task holds
STEP = 256              # vectors compared with all queries of a task at once
ENERGY = 0.7            # share of the squared lengths that the partial sums cover
EXACT = 2.0 ** 53       # whole numbers up to here are exact as doubles
FOUND = "query_id long, vec_id long, score long"


def rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Right singular vectors of the table, largest first, and how many of them hold most of the lengths."""
    gram = partition_sum(vectors.select("x"), lambda rows: _gram(rows["x"], width), (width, width))
    values, axes = np.linalg.eigh(gram)
    values, axes = np.maximum(values[::-1], 0), axes[:, ::-1]
    share = np.cumsum(values) / max(values.sum(), 1e-300)
    return np.ascontiguousarray(axes), min(width, int(np.searchsorted(share, ENERGY)) + 1)


def _gram(column, width: int) -> np.ndarray:
    x = stack(column.map(lambda row: np.pad(row, (0, width - len(row)))))
    return x.T @ x


class Best:
    """The best ``k`` partners of each query so far: higher scores first, then smaller ids."""

    def __init__(self, floors: np.ndarray, last_ids: np.ndarray, k: int):
        self.k, self.floors, self.last_ids = k, floors.copy(), last_ids.copy()
        self.rows, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores > self.floors[rows]) | ((scores == self.floors[rows]) & (ids < self.last_ids[rows]))
        if not better.any():
            return
        rows, ids, scores = (np.concatenate([old, new[better]]) for old, new in
                             ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, ~scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == self.k - 1
        self.floors[rows[last]], self.last_ids[rows[last]] = scores[last], ids[last]
        self.rows, self.ids, self.scores = (a[place < self.k] for a in (rows, ids, scores))


def search(queries: pa.Table, vectors: pa.Table, axes: np.ndarray, leading: int, k: int) -> pa.Table:
    """The up to ``k`` vectors of a slab that beat each query's floor.

    Scores are exact as long as they fit 64 bits.
    """
    width = len(axes)
    q, query_ids = matrix(queries["x"], width), queries["vec_id"].to_numpy()
    x, ids = matrix(vectors["x"], width), vectors["vec_id"].to_numpy()
    order = np.lexsort((ids, -vectors["length"].to_numpy()))
    x, ids, lengths = x[order], ids[order], vectors["length"].to_numpy()[order]
    q_lengths = queries["length"].to_numpy()
    number = np.float64 if q_lengths.max(initial=0) * lengths.max(initial=0) < EXACT else np.int64
    q_turned, x_turned = q @ axes, x @ axes
    q_rest, x_rest = (np.sqrt((t[:, leading:] ** 2).sum(1)) for t in (q_turned, x_turned))
    best = Best(queries["floor"].to_numpy(), queries["last_id"].to_numpy(), k)
    for at in range(0, len(x), STEP):
        part = slice(at, at + STEP)
        # Rounding errors of the rotated sums stay far below this slack.
        slack = 1e-9 * q_lengths * lengths[at] + 1e-6
        alive = np.flatnonzero(q_lengths * lengths[at] + slack >= best.floors)
        if not len(alive):
            break
        bound = q_turned[alive, :leading] @ x_turned[part, :leading].T + q_rest[alive, None] * x_rest[part]
        open_pairs = bound + slack[alive, None] >= best.floors[alive, None]
        some, near = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(some):
            continue
        rows = alive[some]
        scores = (q[rows].astype(number) @ x[part][near].astype(number).T).astype(np.int64)
        other = query_ids[rows, None] != ids[part][near]
        i, j = np.nonzero(other & (scores >= best.floors[rows, None]))
        best.add(rows[i], ids[part][near][j], scores[i, j])
    return pa.table({"query_id": query_ids[best.rows], "vec_id": best.ids, "score": best.scores})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best partners.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of these whole numbers. Queries are the rows for which ``is_query`` holds.
    Every other row is a possible partner. Ties go to the smaller id, and a query
    with fewer partners gets them all. Rows without an id and vectors that are null
    or hold null or non-finite components take no part. Rows that share an id count as
    the same one, so they aren't each other's partners. A shorter vector counts as if it ended in zeros,
    and one without components takes no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = whole_numbers(vectors, id_col, vector_col, scale, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("x")), F.lit(0)).alias("width"),
                    F.count_if("is_query").alias("queries")).first()
    if not size["queries"]:
        return (rows.where("is_query").limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                                       F.lit(0).cast("long").alias("score")))
    axes, leading = rotation(rows, size["width"])
    slabs, query_slabs = (math.ceil(n / most) for n, most in ((size["n"], SLAB), (size["queries"], QUERY_SLAB)))
    rows = stored(rows.withColumn("length", length).repartitionByRange(slabs, F.desc("length"), F.col("vec_id"))
                  .withColumn("slab", F.spark_partition_id()), "vectors-by-length")
    longest = {r["slab"]: r["longest"] for r in rows.groupBy("slab").agg(F.max("length").alias("longest")).collect()}
    first = min(longest)

    queries = (rows.where("is_query").drop("slab", "is_query")
               .withColumn("query_slab", F.pmod(F.xxhash64("vec_id"), F.lit(query_slabs)).cast("int")))
    to_all = F.explode(F.sequence(F.lit(0), F.lit(query_slabs - 1))).alias("query_slab")
    # New names tell Spark the partners' columns from those of the queries, which come from the same table.
    partners = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "x", "length", "slab")], to_all)

    def met(asked: DataFrame, given: DataFrame) -> DataFrame:
        return asked.groupBy("query_slab", "slab").cogroup(given.groupBy("query_slab", "slab")).applyInArrow(
            lambda left, right: search(left, right, axes, leading, k), FOUND)

    lowest, highest = -2 ** 63, 2 ** 63 - 1
    start = queries.withColumns({"slab": F.lit(first), "floor": F.lit(lowest), "last_id": F.lit(highest)})
    found = stored(met(start, partners.where(F.col("slab") == first)), "best-of-longest")
    if len(longest) > 1:
        worst = (found.groupBy("query_id").agg(F.count("*").alias("n"), F.min(F.struct("score", (-F.col("vec_id")).alias("id"))).alias("last"))
                 .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), F.col("last.score").alias("floor"),
                                                (-F.col("last.id")).alias("last_id")))
        others = F.array(*[F.struct(F.lit(s).alias("slab"), F.lit(v).alias("longest"))
                           for s, v in sorted(longest.items()) if s != first])
        reach = F.col("length") * (1 + 1e-9)
        later = (queries.join(worst, "vec_id", "left")
                 .fillna({"floor": lowest, "last_id": highest})
                 .withColumn("slab", F.explode(F.filter(others, lambda o: o["longest"] * reach + 1 >= F.col("floor"))))
                 .withColumn("slab", F.col("slab.slab")))
        found = found.unionAll(met(later, partners.where(F.col("slab") != first)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
