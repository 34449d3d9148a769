"""Groups of near-duplicate documents by a Jaccard join of word shingles.

The shingles of a document are ordered by hash and cut into blocks of equal
hash ranges. Two sets that are similar enough differ in fewer shingles than
there are blocks, so several blocks are the same in both. The index therefore
keeps its lists per block position and content: a set reads the lists of its
own blocks and skips all others. Blocks without a shingle, or with a single one
in larger sets, have no list: they would bring together whatever shares a
common phrase. Where two similar sets could share fewer than two lists for
that reason, further keys make up for it (see ``block_keys``), so no link is lost.

Within a list not every pair is compared. A set is compared with the list's
leader first; if they are linked, the leader's answers hold for it too, as
far as groups are concerned, so thousands of copies take a few comparisons each. Sets that are
still in different groups then meet by the rarest shingles of those that remain
(see ``pairs_by_rare_shingles``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.llm.components import connected_components
from textsignal.llm.shared import stored, text_of
from textsignal.llm.words import LOWER, WHITE_SPACE, grams, mixed, slices, split_words
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

SHINGLE = 5
PERCENT = 80
GROWTH = 1.25       # from one band of set sizes to the next
FEW_BLOCKS = 5      # sets with more blocks than this list only those of two or more shingles
PAIRS_PER_ROW = 1   # comparisons per index row from which on another leader is tried first


class Bands:
    """Set sizes in bands, each with its number of blocks.

    Sets that can be linked lie in the same or in neighbouring bands; they
    meet in the blocks of the larger one's band.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.low = [1]

    def of(self, n: int) -> int:
        while self.low[-1] <= n:
            self.low.append(max(self.low[-1] + 1, int(np.ceil(self.low[-1] * max(GROWTH, 100 / self.percent)))))
        return int(np.searchsorted(self.low, n, "right")) - 1

    def borders(self, band: int) -> np.ndarray:
        """Hashes at which the band's blocks begin, but for the first."""
        self.of(self.low[-1] if band + 1 >= len(self.low) else 1)
        # Linked sets differ in at most this share of the smaller one's size.
        most = (self.low[band + 1] - 1) * (100 - self.percent) // self.percent
        blocks = most + 2
        return np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)

    def reached(self, n: int) -> list[int]:
        """The bands in whose blocks a set of this size can meet a partner."""
        own = self.of(n)
        return [own, own + 1] if n * 100 >= self.low[own + 1] * self.percent else [own]


@cache
def bands(percent: int) -> tuple[Bands, dict[int, np.ndarray]]:
    return Bands(percent), {}


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's blocks, for ``shingles`` sorted and without repeats.

    Two linked sets have two keys in common, or one if they share a single shingle.
    They differ in ``most`` shingles at most. A set with more listed blocks than
    ``most + 1`` therefore keeps two of them. In any other set, a pair with fewer
    common blocks has its differences spread so thinly that at most ``spare - 1`` of
    the listed blocks differ in no or several shingles. So of ``spare`` blocks one differs in a
    single shingle, and the larger version without that shingle has the key of
    the smaller one. Sets with too few blocks for this add their first shingles, of which
    linked sets share two.
    """
    sizes, borders = bands(percent)
    hashes = mixed(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    most = len(shingles) * (100 - percent) // percent
    out = []
    for band in sizes.reached(len(shingles)):
        if band not in borders:
            borders[band] = sizes.borders(band)
        edges = np.concatenate([[0], np.searchsorted(shingles, borders[band]), [len(shingles)]])
        place = mixed(np.arange(len(edges) - 1, dtype=np.uint64) + np.uint64(band << 32))
        held, content = edges[1:] - edges[:-1], sums[edges[1:]] - sums[edges[:-1]]
        least = 2 if len(place) > FEW_BLOCKS else 1
        out.append(mixed(content ^ place)[held >= least])
        spare = most + 2 - len(out[-1])
        if spare > 0:
            larger = np.flatnonzero(held > least)
            chosen = np.zeros(len(held), bool)
            chosen[larger[:spare]] = True
            chosen = np.repeat(chosen, held)
            out.append(mixed((np.repeat(content, held)[chosen] - hashes[chosen]) ^ np.repeat(place, held)[chosen]))
            if len(larger) < spare:
                out.append(mixed(~shingles[:len(shingles) * (100 - percent) // 100 + 2]))
    return np.unique(np.concatenate(out))


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document; shorter texts are one shingle."""
    words = split_words(batch["text"], WHITE_SPACE, LOWER)
    own = [words.hashes[words.of(i)] for i in range(len(batch))]
    return [np.unique(grams(w, min(size, len(w)))) if len(w) else w for w in own]


def set_id(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64)).astype(np.int64)[0])


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays or [np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def indexed(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n``, ``set_id`` and block keys of every document."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets), pa.int64()),
                 lists([block_keys(s, percent) if len(s) else s for s in sets])], names=["doc_id", "n", "set_id", "keys"])

    return texts.mapInArrow(index, "doc_id long, n long, set_id long, keys array<long>")


def with_shingles(texts: DataFrame, size: int) -> DataFrame:
    """``set_id`` and the shingles of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, size)
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), lists(sets)],
                                             names=["set_id", "shingles"])

    return texts.mapInArrow(read, "set_id long, shingles array<long>")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def pairs_by_rare_shingles(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that can still be similar, from the rows of the open lists.

    Order the shingles from the rarest on. Two similar sets then share one of their
    first ``n - least overlap + 1`` shingles, since the others are fewer than the overlap. What texts of one origin don't share,
    each one's own changes, comes first in this order. So copies that
    differ too much have nothing in common there and never meet, however many there are.
    """
    open_sets = rest.select("set_id", "n", "group").distinct()
    shingles = open_sets.join(sets, "set_id").select("set_id", "n", "group", F.explode("shingles").alias("shingle"))
    counted = shingles.withColumn("held", F.count("*").over(Window.partitionBy("shingle")))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("held", "shingle"))
    first = (counted.withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
             .where("held > 1"))
    first = stored(first.select("shingle", "set_id", "n", "group", "place"), "rare-shingles")
    other = first.select("shingle", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("group").alias("others"),
                         F.col("place").alias("other_place"))
    # From the first shared shingle on, both sets must have enough left for the least overlap.
    overlap = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    left = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place")) + 1
    return (first.join(other, "shingle").where((F.col("set_id") < F.col("b")) & (F.col("group") != F.col("others")) & (left >= overlap))
            .select(F.col("set_id").alias("a"), "b").distinct())


def set_links(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, from the index rows ``key``, ``set_id``, ``n``.

    Rounds with a leader per list go on while they shrink the number of pairs
    left; the sets of lists that still hold several groups then meet by their rarest shingles.
    """
    fits = (F.greatest("n", "m") * percent <= F.least("n", "m") * 100) & (F.col("a") != F.col("b"))
    rows, links, groups, before = index.count(), None, None, None
    # The text that others were copied from shares its blocks with most of them: it leads.
    lengths = index.groupBy("key").agg(F.count("*").alias("length"))
    weights = index.join(lengths, "key").groupBy("set_id").agg(F.sum("length").alias("weight"))
    index = stored(index.join(weights, "set_id"), "weighted-keys")
    while True:
        grouped = index.withColumn("group", F.col("set_id")) if groups is None else (
            index.join(groups, index["set_id"] == groups["node"], "left")
            .select(*index.columns, F.coalesce("component", "set_id").alias("group")))
        # Rows outside the largest group of their list must meet all the others.
        sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("size"))
        lists_left = (sizes.groupBy("key").agg(F.sum("size").alias("total"), F.max(F.struct("size", "group")).alias("most"))
                      .where("total > most.size"))
        rest = stored(grouped.join(lists_left, "key").select(
            "key", "set_id", "n", "weight", "group", F.col("most.group").alias("main"), "total"), "open-rows")
        apart = rest.where("group <> main")
        left = apart.agg(F.sum("total")).first()[0] or 0
        if left <= PAIRS_PER_ROW * rows or (before is not None and left > 0.8 * before):
            break
        before = left
        leaders = (rest if groups is None else apart).groupBy("key").agg(
            F.max_by(F.struct("set_id", "n", "group"), F.struct("weight", "set_id")).alias("leader"))
        pairs = (rest.join(leaders, "key").where("group <> leader.group")
                 .select(F.col("set_id").alias("a"), "n", F.col("leader.set_id").alias("b"), F.col("leader.n").alias("m"))
                 .where(fits).groupBy("a", "b").agg(F.count("*").alias("lists")).where("lists > 1").select("a", "b"))
        new = stored(linked(pairs, sets, percent), "links")
        links = new if links is None else links.unionAll(new)
        groups = stored(connected_components(links), "groups")
    if left:
        new = stored(linked(pairs_by_rare_shingles(rest, sets, percent), sets, percent), "links")
        links = new if links is None else links.unionAll(new)
    return links if links is not None else index.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0)


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                  percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are what white space separates, with A-Z lower-cased; a document's
    set has its distinct shingles of ``size`` words, or the whole text if it has fewer. Two documents are linked
    if their sets' intersection is at least ``percent`` per cent of the union,
    and a component is all that links connect; its id is its smallest
    ``doc_id``. Null texts and texts without words are linked with nothing.
    Equal sets are compared once, whatever number of documents has them.
    """
    ship_package(docs.sparkSession)
    texts = text_of(docs, id_col, text_col)
    index = stored(indexed(texts, size, percent), "sets")
    distinct = index.where("n > 0").dropDuplicates(["set_id"])
    keys = distinct.select(F.explode("keys").alias("key"), "set_id", "n")
    # Minimum and maximum come from a window, so that the keys are shuffled once only.
    holders = Window.partitionBy("key")
    shared = keys.withColumns({"low": F.min("set_id").over(holders), "high": F.max("set_id").over(holders)})
    shared = stored(shared.where("low < high").select("key", "set_id", "n"), "shared-keys")

    first = index.join(shared.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id")).select(F.col("doc_id").alias("wanted"))
    sets = stored(with_shingles(texts.join(first.distinct(), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi"),
                                size).dropDuplicates(["set_id"]), "shingles")
    groups = connected_components(set_links(shared, sets, percent))
    members = (index.join(groups, F.col("set_id") == F.col("node"), "left")
               .select("doc_id", "n", F.coalesce("component", "set_id").alias("group")))
    smallest = members.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return (members.join(smallest, "group", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(spark.read.parquet(table_path(data_dir, "documents")), size=3, percent=90)
