"""Search for benchmark passages in training documents by spaced-seed hashing.

A seed mask covers a short run of words and ignores some of its positions, so
a passage whose words were partly replaced still shares hashes with the
original. Hashes of the benchmark are looked up at every word of every
document; each hit fixes an alignment, along which the words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import text_of
from textsignal.llm.words import GRAM, LOWER, PUNCTUATION, Words, mixed, powers, slices, split_words
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

# 1: the word counts, 0: it may differ. Whichever fifth of 7 to 15 words is replaced, one of these masks still fits.
MASKS = ("11111", "110111", "1101011", "1001111")
OVERLAP = 13           # words an overlap must span; shorter benchmark items must be covered whole
SAME_WORDS = 0.8       # share of them that must be the same
LEAST_WORDS = 7        # items with fewer words are too common to prove a leak
BLOCK_BYTES = 16_000_000
HITS = 4_000_000

FOUND = "doc_id long, item_id long, first_word long, n_words long, n_same long"


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hashes of the words that the mask counts, one per position it fits at."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j, p in enumerate(powers(GRAM, len(mask))):
        if mask[j] == "1":
            out += hashes[j:j + n] * p
    return mixed(out + np.uint64(int(mask, 2)))


class SeedIndex:
    """Seeds of a block of benchmark items, sorted, with a bit table before them."""

    def __init__(self, ids: list[int], texts: list[str], masks: tuple[str, ...],
                 least_words: int = LEAST_WORDS):
        words = split_words(pa.array(texts, pa.large_string()), PUNCTUATION, LOWER)
        self.masks, self.ids = masks, ids
        self.items = [words.hashes[words.of(i)] for i in range(len(ids))]
        found = [(seeds(w, m), i) for i, w in enumerate(self.items) if len(w) >= least_words for m in masks]
        self.keys = np.concatenate([k for k, _ in found] or [np.zeros(0, np.uint64)])
        self.item = np.concatenate([np.full(len(k), i) for k, i in found] or [np.zeros(0, int)])
        self.at = np.concatenate([np.arange(len(k)) for k, _ in found] or [np.zeros(0, int)])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.item, self.at = self.keys[order], self.item[order], self.at[order]
        self.bits = max(16, int(len(self.keys)).bit_length() + 5)
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self.keys >> np.uint64(64 - self.bits)] = True

    def alignments(self, hashes: np.ndarray) -> np.ndarray:
        """Rows (item, position of the item's first word) at which some seed agrees, in that order.

        Repetitive texts agree at far more pairs of positions than alignments, so hits are
        gathered ``HITS`` at a time and reduced before the next ones follow.
        """
        found, offset = np.zeros(0, np.int64), 1 << 39
        for mask in self.masks:
            own = seeds(hashes, mask)
            at = np.flatnonzero(self.seen[own >> np.uint64(64 - self.bits)])
            low = np.searchsorted(self.keys, own[at], "left")
            n = np.searchsorted(self.keys, own[at], "right") - low
            at, low, n = at[n > 0], low[n > 0], n[n > 0]
            ends = np.cumsum(n)
            i = 0
            while i < len(n):
                until = max(i + 1, int(np.searchsorted(ends, ends[i] - n[i] + HITS, "right")))
                some = n[i:until]
                first = np.cumsum(some) - some
                hit = np.repeat(low[i:until] - first, some) + np.arange(some.sum())
                start = np.repeat(at[i:until], some) - self.at[hit]
                found = np.union1d(found, (self.item[hit] << 40) + start + offset)
                i = until
        return np.stack([found >> 40, (found & ((1 << 40) - 1)) - offset], axis=1)


def longest_overlap(same: np.ndarray, need: int, share: float) -> tuple[int, int, int] | None:
    """The longest stretch of at least ``need`` positions of which ``share`` are true.

    Returns (start, length, number true) of the stretch without the false positions at its
    ends, or None.
    """
    if np.count_nonzero(same) < math.ceil(need * share - 1e-9):
        return None
    # A stretch qualifies if its surplus, true - share * length, isn't negative: the surplus up
    # to its end is at least that up to its start. The earliest such start is the best one.
    surplus = np.concatenate([[0.0], np.cumsum(same - share)])
    starts = np.searchsorted(-np.minimum.accumulate(surplus), -(surplus + 1e-9), "left")
    lengths = np.arange(len(surplus)) - starts
    end = int(np.argmax(lengths))
    if lengths[end] < need:
        return None
    true = starts[end] + np.flatnonzero(same[starts[end]:end])
    return int(true[0]), int(true[-1] - true[0] + 1), len(true)


def overlaps(words: Words, ids: list[int], index: SeedIndex, overlap: int, share: float) -> Iterator[tuple]:
    """The longest verified overlap of each document with each item that it shares a seed with."""
    # All documents of the slice are looked up at once; alignments across borders are cut below.
    borders, pairs = words.first, {}
    rows = index.alignments(words.hashes)
    lengths = np.array([len(passage) for passage in index.items], np.int64)[rows[:, 0]]
    lows = np.maximum(rows[:, 1], 0)
    highs = np.minimum(rows[:, 1] + lengths, len(words.hashes))
    docs = np.searchsorted(borders, lows, "right") - 1, np.searchsorted(borders, highs, "left")
    for item, start, low, high, first, last in zip(*map(np.ndarray.tolist, (*rows.T, lows, highs, *docs))):
        passage, same = index.items[item], None
        for doc in range(first, last):
            a, b = max(low, borders[doc]), min(high, borders[doc + 1])
            if b - a <= pairs.get((doc, item), (0, 0))[1]:
                continue    # can't be longer than what is known, as in texts that repeat one phrase
            if same is None:
                same = words.hashes[low:high] == passage[low - start:high - start]
            found = longest_overlap(same[a - low:b - low], min(overlap, len(passage)), share)
            if found and found[1] > pairs.get((doc, item), (0, 0))[1]:
                pairs[doc, item] = (a - borders[doc] + found[0], *found[1:])
    for (doc, item), found in pairs.items():
        yield ids[doc], index.ids[item], *map(int, found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
                            overlap: int = OVERLAP, share: float = SAME_WORDS, least_words: int = LEAST_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that contain a benchmark passage, with the words it takes up.

    Words are runs of digits, letters and non-ASCII characters, lower-cased. A
    document is reported with an item if, aligned at a shared seed, at least
    ``overlap`` words in a row (all words of shorter items) hold at least
    ``share`` equal ones. One row per such pair: ``doc_id``, ``item_id``,
    ``first_word``, ``n_words`` of the longest overlap, from its first to its last
    equal word, and ``n_same`` equal words. Null and empty texts, and items of fewer
    than ``least_words`` words, match nothing; repeated rows are reported each.

    The benchmark is sent to the executors in blocks of about ``block_bytes``,
    each of which passes over the documents once, so its size has no limit.
    """
    ship_package(docs.sparkSession)
    docs = text_of(docs, id_col, text_col)
    items = text_of(benchmark, item_col, item_text_col)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            SeedIndex([r["doc_id"] for r in rows], [r["text"] for r in rows], masks, least_words))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [part.split()[0] for part in FOUND.split(", ")]
            for batch in slices(batches):
                words = split_words(batch["text"], PUNCTUATION, LOWER)
                rows = list(overlaps(words, batch["doc_id"].to_pylist(), index.value, overlap, share))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        return docs.mapInArrow(look_up, FOUND)

    found = search(0)
    for block in range(1, blocks):
        found = found.unionAll(search(block))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item and place."""
    return find_benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")),
                                   spark.read.parquet(table_path(data_dir, "benchmark")))
