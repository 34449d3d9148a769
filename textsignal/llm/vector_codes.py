"""Product quantization: vectors as short codes over small codebooks, fitted in whole numbers.

Every vector is cut into equal parts, and each part position has a codebook
of its own. Rounds of k-means assign each part to its nearest entry and move
the entries to the middle of their parts.

From the second round on most distances needn't be computed. Each part keeps
the entries that were closest after its own, with a lower bound of the distance to
each, and one outer bound for all others (Drake and Hamerly, 2012). When entries move, the bounds shrink
by the way they went. Only where a bound no longer exceeds the distance to the part's own entry are distances computed
again, to the kept entries or, if the outer bound failed, to all. These comparisons use whole numbers,
so ties and results are those of a full search. Each round keeps only as many
entries as the round before had to look at.

The state of a round is a table in the shared folder. A codebook's size
depends on the parameters, not on the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.integer_vectors import SCALE, matrix, whole_numbers
from textsignal.llm.shared import stored
from textsignal.operators.distributed import partition_sum
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

PARTS = 16
ENTRIES = 64            # at most 256: an index is one byte
ROUNDS = 2
SLICE = 2_048           # vectors whose distances to all entries are held at once
FARTHEST = 2 ** 16 - 1  # lower bounds are kept as 16-bit whole numbers
STATE = "vec_id long, label string, x array<long>, own binary, near binary, bounds binary, used int, error long"


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of ``x`` (n, parts, 1, size) to ``entries`` that fit its shape."""
    return ((x - entries) ** 2).sum(-1)


def lower(distances: np.ndarray) -> np.ndarray:
    """Whole numbers that don't exceed the distances."""
    return np.clip(np.floor(distances * (1 - 1e-12)), 0, FARTHEST).astype(np.uint16)


@dataclass
class Assignment:
    """Nearest entry, the next nearest with their lower bounds, and the outer bound last."""

    own: np.ndarray     # (n, parts)
    near: np.ndarray    # (n, parts, b)
    bounds: np.ndarray  # (n, parts, b + 1)


def full_search(x: np.ndarray, codebooks: np.ndarray, keep: int) -> Assignment:
    """Compare parts with all entries; ``x`` is (n, parts, size), ``codebooks`` (parts, entries, size)."""
    distances = np.stack([squares(x[:, p, None], codebooks[p]) for p in range(x.shape[1])], 1)
    # A stable sort puts the lower index first among equals.
    order = np.argsort(distances, axis=-1, kind="stable")
    roots = np.sqrt(np.take_along_axis(distances, order, -1))
    outer = lower(roots[..., keep + 1:keep + 2]) if keep + 1 < order.shape[-1] else np.full(order.shape[:2] + (1,), FARTHEST, np.uint16)
    return Assignment(order[..., 0].astype(np.uint8), order[..., 1:keep + 1].astype(np.uint8),
                      np.concatenate([lower(roots[..., 1:keep + 1]), outer], -1))


def bounded_search(x: np.ndarray, codebooks: np.ndarray, moved: np.ndarray, last: Assignment,
                   keep: int) -> tuple[Assignment, np.ndarray]:
    """The assignment after entries moved by ``moved`` (parts, entries), and the kept entries each vector needed."""
    part = np.arange(x.shape[1])[None, :]
    own, near = last.own.astype(np.int64), last.near.astype(np.int64)
    bounds = last.bounds.astype(np.float64)
    bounds[..., :-1] -= moved[part[..., None], near]
    others = codebooks.shape[1] > near.shape[-1] + 1
    bounds[..., -1] = bounds[..., -1] - moved.max(1) if others else np.inf
    reach = np.sqrt(((x - codebooks[part, own]) ** 2).sum(-1)) * (1 + 1e-12)
    failed = bounds <= reach[..., None]
    needed = np.where(failed[..., :-1], np.arange(1, near.shape[-1] + 1), 0).max(-1, initial=0)
    needed = np.where(failed[..., -1], near.shape[-1], needed)
    out = Assignment(last.own.copy(), last.near[..., :keep].copy(), lower(np.maximum(np.minimum(bounds, FARTHEST), 0)))
    if keep < near.shape[-1]:  # what is no longer kept falls under the outer bound
        out.bounds = np.concatenate([out.bounds[..., :keep], out.bounds[..., keep:].min(-1, keepdims=True)], -1)
    i, p = np.nonzero(failed[..., :-1].any(-1) & ~failed[..., -1])
    if len(i):
        known = np.sort(np.concatenate([own[i, p, None], near[i, p]], -1), -1)
        distances = squares(x[i, p, None], codebooks[p[:, None], known])
        order = np.argsort(distances, axis=-1, kind="stable")
        known, roots = np.take_along_axis(known, order, -1), np.sqrt(np.take_along_axis(distances, order, -1))
        out.own[i, p], out.near[i, p] = known[:, 0], known[:, 1:keep + 1]
        left = np.minimum(roots[:, keep + 1:].min(-1, initial=np.inf), bounds[i, p, -1])
        out.bounds[i, p] = lower(np.minimum(np.concatenate([roots[:, 1:keep + 1], left[:, None]], -1), FARTHEST))
    i, p = np.nonzero(failed[..., -1])
    for position in np.unique(p):
        rows = i[p == position]
        again = full_search(x[rows, position, None], codebooks[position, None], keep)
        out.own[rows, position] = again.own[:, 0]
        out.near[rows, position], out.bounds[rows, position] = again.near[:, 0], again.bounds[:, 0]
    return out, needed.max(-1, initial=0)


def fixed(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    """A binary column whose values all hold an array of this shape."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def assigned(rows: DataFrame, codebooks: np.ndarray, keep: int, moved: np.ndarray | None = None,
             kept: int = 0) -> DataFrame:
    """The state table after assigning all parts; ``moved`` and ``kept`` describe the state in ``rows``, if there is one."""
    parts, _, size = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                x = matrix(batch["x"], parts * size)
                cut = x.reshape(len(x), parts, size)
                if moved is None:
                    now, used = full_search(cut, codebooks, keep), np.full(len(x), keep)
                else:
                    last = Assignment(fixed(batch["own"], np.uint8, parts), fixed(batch["near"], np.uint8, parts, kept),
                                      fixed(batch["bounds"], np.uint16, parts, kept + 1))
                    now, used = bounded_search(cut, codebooks, moved, last, keep)
                error = ((cut - codebooks[np.arange(parts), now.own]) ** 2).sum((1, 2))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["x"], binary(now.own), binary(now.near), binary(now.bounds),
                     pa.array(used, pa.int32()), pa.array(error, pa.int64())],
                    names=["vec_id", "label", "x", "own", "near", "bounds", "used", "error"])

    return rows.mapInArrow(assign, STATE)


def middles(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its parts; entries without parts stay."""
    parts, entries, size = codebooks.shape

    def add_up(rows) -> np.ndarray:
        x = np.stack([np.pad(r, (0, parts * size - len(r))) for r in rows["x"]]).reshape(-1, parts, size)
        own = np.stack([np.frombuffer(r, np.uint8) for r in rows["own"]])
        sums = np.zeros((parts, entries, size + 1))
        for p in range(parts):
            np.add.at(sums[p, :, :size], own[:, p], x[:, p])
            sums[p, :, size] = np.bincount(own[:, p], minlength=entries)
        return sums

    # Sums of whole numbers are exact as doubles up to 2^53.
    sums = partition_sum(state.select("x", "own"), add_up, (parts, entries, size + 1)).astype(np.int64)
    counts = sums[..., size:]
    return np.where(counts > 0, sums[..., :size] // np.maximum(counts, 1), codebooks)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
           vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, part size) that they refer to.

    The table has ``vec_id``, ``label`` (as text), ``code`` (two hexadecimal digits per part)
    and ``error``, the squared distance between the vector and what its code stands for.
    Components are multiplied by ``scale`` and rounded down. A codebook starts with the parts of
    the smallest ids; with fewer vectors than ``entries`` it is shorter. Distances tie to the lower index.

    Rows without an id and vectors that are null, empty or hold null or non-finite
    components are left out. Shorter vectors count as if they ended in zeros, and so does a last part that doesn't
    fill up. A repeated id is encoded once per row. An empty table gives no rows and empty codebooks.
    """
    ship_package(vectors.sparkSession)
    rows = whole_numbers(vectors, id_col, vector_col, scale, F.col(label_col).cast("string").alias("label"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    size = -(-width // parts)
    first = [r["x"] for r in rows.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()]
    start = np.array([r + [0] * (parts * size - len(r)) for r in first], np.int64).reshape(len(first), parts, size)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    keep = min(max(len(first) // 4, 1), len(first) - 1) if first else 0
    state = stored(assigned(rows, codebooks, keep), "codes") if first else rows.limit(0).withColumns(
        {"own": F.lit(b""), "error": F.lit(0).cast("long")})
    for _ in range(rounds if first else 0):
        after = middles(state, codebooks)
        moved = np.sqrt(((after - codebooks) ** 2).sum(-1)) * (1 + 1e-12)
        # The first state says nothing about how many kept entries a round needs.
        kept, keep = keep, min(keep, max(len(first) // 8, state.agg(F.max("used")).first()[0]))
        codebooks = after
        state = stored(assigned(state, codebooks, keep, moved, kept), "codes")
    return state.select("vec_id", "label", F.lower(F.hex("own")).alias("code"), "error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of all that share a label."""
    codes, codebooks = encode(spark.read.parquet(table_path(data_dir, "embeddings")))
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")))
