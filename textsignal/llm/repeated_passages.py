"""Removal of long passages that earlier documents hold, by partitioned suffix trees.

A suffix here starts at a word; two documents share a passage of 50 words
where two suffixes meet in a tree node at least 50 words deep. One tree over a
corpus fits no machine, so suffixes are split by prefix into groups that do:

* The window of 50 words at each suffix is filed under its rarest-looking run
  of eight words (the one with the smallest hash). Equal windows have the same
  one, and neighbouring windows mostly share it, so they travel as one piece.
* Pieces whose run only one document has, or that all documents have alike,
  need no tree. The others are dealt into groups small enough for memory.
* Where too many different pieces share a run, the prefix is extended to the
  whole window: such a group is a single deep node, and its earliest document
  is found by an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import stored, text_of
from textsignal.llm.words import GRAM, grams, slices, spans_hashed, split_words
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

DEPTH = 50           # words of the shortest passage that is removed
RUN = 8              # words of the first prefix
PIECE = 64           # most windows in a piece
GROUP_PIECES = 2_000     # pieces in one tree, about
LONG_PREFIX = 10_000     # pieces with one run from which on the prefix is extended


def pieces(hashes: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest eight words: (run, first window, windows, content)."""
    short = grams(hashes, min(RUN, depth))
    width, low, span = depth - min(RUN, depth) + 1, short, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    first = np.concatenate([[True], low[1:] != low[:-1]])
    begin = np.maximum.accumulate(np.where(first, np.arange(len(low)), 0))
    start = np.flatnonzero((np.arange(len(low)) - begin) % PIECE == 0)
    count = np.diff(np.append(start, len(low)))
    return low[start], start, count, spans_hashed(hashes, start, start + count + depth - 1, GRAM)


def filed(texts: DataFrame, depth: int) -> DataFrame:
    """All pieces of all documents, without their words."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, ids = split_words(batch["text"]), np.asarray(batch["doc_id"].fill_null(0))
            found = [(ids[i], pieces(words.hashes[words.of(i)], depth)) for i in range(len(ids))
                     if words.first[i + 1] - words.first[i] >= depth]
            if found:
                run, start, count, content = (np.concatenate(c) for c in zip(*(f for _, f in found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([i for i, _ in found], [len(f[0]) for _, f in found]), pa.int64()),
                     pa.array(run.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(start, pa.int64()), pa.array(count, pa.int64())],
                    names=["doc_id", "run", "content", "start", "windows"])

    return texts.mapInArrow(file, "doc_id long, run long, content long, start long, windows long")


def cut_out(texts: DataFrame, wanted: DataFrame, depth: int) -> DataFrame:
    """Fetch the text of the wanted pieces, or only their windows' hashes where the prefix is extended."""
    per_doc = wanted.groupBy(F.col("first").alias("of")).agg(
        F.collect_list(F.struct("run", "content", "start", "windows", "extended")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = split_words(batch["text"]), []
            for i, (doc, asked) in enumerate(zip(batch["doc_id"].to_pylist(), batch["wanted"].to_pylist())):
                for w in asked:
                    at = words.first[i] + w["start"]
                    end = at + w["windows"] + depth - 1
                    if w["extended"]:
                        starts = np.arange(w["windows"])
                        nodes = spans_hashed(words.hashes[at:end], starts, starts + depth, GRAM).view(np.int64).tolist()
                    text = "" if w["extended"] else words.data[words.starts[at]:words.ends[end - 1]].tobytes().decode()
                    rows.append((doc, w["run"], w["content"], text, nodes if w["extended"] else None))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "run", "content", "text", "nodes"])

    return (texts.join(per_doc, F.col("doc_id") == F.col("of")).select("doc_id", "text", "wanted")
            .mapInArrow(cut, "doc_id long, run long, content long, text string, nodes array<long>"))


def deep_nodes(hashes: np.ndarray, depth: int) -> np.ndarray:
    """For the suffix at each word, the number of its tree node at ``depth`` words.

    Nodes at depth 1, 2, 4, ... are numbered in turn: a node twice as deep is a
    pair of nodes. Suffixes that are too short get numbers of no meaning.
    """
    node, span = np.unique(hashes, return_inverse=True)[1].astype(np.int64), 1
    while span < depth:
        step = min(span, depth - span)
        behind = np.concatenate([node[step:], np.zeros(step, np.int64)])
        node = np.unique(node * (len(node) + 1) + behind, return_inverse=True)[1].astype(np.int64)
        span += step
    return node


def ranges(covered: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Runs of true windows as (first word, words)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [(int(a), int(b - a) + depth - 1) for a, b in zip(edges[::2], edges[1::2])]


def repeats_in_trees(cut: DataFrame, groups: int, depth: int) -> DataFrame:
    """Word ranges of each piece that a piece of an earlier document in its group also has."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        words = split_words(pa.array(group["text"], pa.large_string()))
        node = deep_nodes(words.hashes, depth)
        windows = np.diff(words.first) - depth + 1
        at = np.concatenate([np.arange(f, f + w) for f, w in zip(words.first, windows)])
        doc = np.repeat(group["doc_id"].to_numpy(), windows)
        earliest = np.full(len(words.hashes), np.iinfo(np.int64).max)
        np.minimum.at(earliest, node[at], doc)
        covered = np.split(earliest[node[at]] < doc, np.cumsum(windows)[:-1])
        rows = [(run, content, start, length) for run, content, own in zip(group["run"], group["content"], covered)
                for start, length in ranges(own, depth)]
        return pd.DataFrame(rows, columns=["run", "content", "from", "length"])

    return (cut.where("nodes is null").withColumn("group", F.pmod(F.xxhash64("run"), F.lit(groups)))
            .groupBy("group").applyInPandas(build, "run long, content long, from long, length long"))


def repeats_by_whole_window(cut: DataFrame, depth: int) -> DataFrame:
    """The same for pieces whose prefix is the whole window."""
    rows = cut.where("nodes is not null").select("doc_id", "run", "content", F.posexplode("nodes").alias("from", "node"))
    earliest = rows.groupBy("run", "node").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    return (rows.join(earliest.where("earliest < latest"), ["run", "node"]).where("earliest < doc_id")
            .select("run", "content", F.col("from").cast("long").alias("from"), F.lit(depth).cast("long").alias("length")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             depth: int = DEPTH) -> DataFrame:
    """Remove all words that lie in a passage of ``depth`` words which a smaller id's document also has.

    Passages are judged on the texts as given. Returns ``doc_id``, ``text``
    (the words that stay, joined by blanks), ``n_words`` and ``n_removed``.
    Words are what white space separates. Null and empty texts have none.
    Documents with equal ids, or without one, don't remove passages from each other.
    """
    ship_package(docs.sparkSession)
    texts = text_of(docs, id_col, text_col)
    known = texts.where("doc_id is not null")
    rows = stored(filed(known, depth), "pieces")

    contents = rows.groupBy("run", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    contents = stored(contents.join(
        contents.groupBy("run").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b"))
        .where("a < b").drop("a", "b"), "run"), "contents")
    wanted = contents.where("n > 1").select("run", "content", "first", (F.col("n") > LONG_PREFIX).alias("extended"))
    wanted = (rows.join(wanted, ["run", "content"]).where("doc_id = first")
              .groupBy("run", "content", "first", "extended").agg(F.min("start").alias("start"), F.min("windows").alias("windows")))
    cut = stored(cut_out(known, wanted, depth), "piece-texts")
    groups = cut.where("nodes is null").count() // GROUP_PIECES + 1
    inside = repeats_in_trees(cut, groups, depth).unionByName(repeats_by_whole_window(cut, depth))

    # A later document with the same piece loses all of it, the first one what the trees found.
    whole = (rows.join(contents.where("first < last").select("run", "content", "first"), ["run", "content"])
             .where("doc_id > first").select("doc_id", "start", (F.col("windows") + depth - 1).alias("length")))
    partly = (rows.join(contents.select("run", "content", "first"), ["run", "content"]).where("doc_id = first")
              .join(inside, ["run", "content"]).select("doc_id", (F.col("start") + F.col("from")).alias("start"), "length"))
    removed = stored(whole.unionByName(partly).groupBy(F.col("doc_id").alias("of"))
                     .agg(F.collect_set(F.struct("start", "length")).alias("removed")), "removed")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts, gone = [], [], []
            for text, spans in zip(batch["text"], batch["removed"].to_pylist()):
                words = text.as_py().encode().split()
                stay = np.ones(len(words), bool)
                for span in spans or ():
                    stay[span["start"]:span["start"] + span["length"]] = False
                kept.append(b" ".join(compress(words, stay.tolist()) if spans else words).decode())
                counts.append(len(words))
                gone.append(int(len(words) - stay.sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(gone, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return (texts.join(removed, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "removed")
            .mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document, as a checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
