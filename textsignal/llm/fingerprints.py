"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The high part of the hash picks one of the
bins, the low part competes for the bin's minimum. Empty bins borrow from a
full one by optimal densification (Shrivastava, 2017), and only the low bits
of each minimum are kept. Two fingerprints agree in a bin with probability
J + (1 - J) / 2^bits, which ``likeness`` corrects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import text_of
from textsignal.llm.words import grams, mixed, slices, split_words
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

BINS = 512
BITS = 4
SHINGLE = 5
EMPTY = np.uint64(2**64 - 1)


def densified(least: np.ndarray) -> np.ndarray:
    """Fill empty bins of each row from bins chosen by a hash of (bin, attempt).

    The choice is the same for all documents, so equal sets stay equal and
    similar ones stay similar. Rows without any value stay empty.
    """
    full = least != EMPTY
    row, col = np.nonzero(~full & full.any(axis=1)[:, None])
    out, attempt, bins = least.copy(), 0, least.shape[1]
    while len(row):
        attempt += 1
        donor = (mixed(col.astype(np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)).astype(np.int64)
        found = full[row, donor]
        out[row[found], col[found]] = least[row[found], donor[found]]
        row, col = row[~found], col[~found]
    return out


def fingerprints(texts: list[str], bins: int = BINS, bits: int = BITS, shingle: int = SHINGLE) -> np.ndarray:
    """Low bits of each bin's minimum: one row per text. Texts without a word give zeros."""
    words = split_words(pa.array(texts, pa.large_string()))
    least = np.full(len(texts) * bins, EMPTY)
    for i in range(len(texts)):
        own = words.hashes[words.of(i)]
        if len(own):
            shingles = grams(own, min(shingle, len(own)))
            at = (shingles >> np.uint64(40)) % np.uint64(bins)
            np.minimum.at(least, i * bins + at.astype(np.int64), mixed(shingles + np.uint64(1)) >> np.uint64(1))
    least = densified(least.reshape(len(texts), bins))
    # The bin takes part in the stored bits: else two texts of one shingle each
    # would agree in all bins or in none.
    stored = mixed(least + np.arange(bins, dtype=np.uint64)) & np.uint64(2**bits - 1)
    return np.where(least == EMPTY, 0, stored).astype(np.uint8)


def packed(rows: np.ndarray, bits: int = BITS) -> list[str]:
    """Fingerprints as hex strings of ``bits`` bits a bin."""
    flat = np.unpackbits(rows[:, :, None], axis=2)[:, :, 8 - bits:].reshape(len(rows), -1)
    return [row.tobytes().hex() for row in np.packbits(flat, axis=1)]


def likeness(a: np.ndarray, b: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Estimated Jaccard similarity of two fingerprints (or of rows of them), 0 to 1."""
    chance = 2.0**-bits
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def in_order(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, sorted, each followed by its successor.

    Range borders are ids of the table itself (approximate percentiles), so the
    first document of every range is known beforehand and is also sent to the
    range before it; the first of all follows the last. Adds ``bucket`` and
    ``follows`` (true for such a copy). Null ids come first.
    """
    found = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / buckets for i in range(1, buckets)] or [0.5], 20 * buckets)).first()
    borders = np.array(sorted({found[0], *found[1]} if found[1] else {0}), np.int64)
    n = len(borders)

    @F.pandas_udf("bucket long, head boolean")
    def place(ids: pd.Series) -> pd.DataFrame:
        known = ids.fillna(borders[0]).astype("int64").to_numpy()
        at = np.maximum(np.searchsorted(borders, known, "right") - 1, 0)
        return pd.DataFrame({"bucket": at, "head": (known == borders[at]) | ids.isna().to_numpy()})

    own = F.struct(F.col("p.bucket").alias("bucket"), F.lit(False).alias("follows"))
    copy = F.struct(F.pmod(F.col("p.bucket") - 1, F.lit(n)).alias("bucket"), F.lit(True).alias("follows"))
    return (docs.withColumn("p", place("doc_id"))
            .select("doc_id", "text", F.explode(F.when(F.col("p.head"), F.array(own, copy))
                                                .otherwise(F.array(own))).alias("to"))
            .select("to.*", "doc_id", "text")
            .repartition("bucket").sortWithinPartitions("bucket", "follows", "doc_id", "text"))


FINGERPRINTED = ("doc_id long, n_chars long, edited_text string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_with_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                                buckets: int | None = None) -> DataFrame:
    """Fingerprint every text, and a version that ends like the next document begins.

    The edited text replaces the last quarter of the characters (rounded down)
    by as many from the start of the next document in id order (all of it where
    it is shorter); the last document is followed by the first. ``near_edited``
    and ``near_next`` are the fingerprint's likeness to the edited text's and to
    the next document's. Texts without words, null ones included, share the
    all-zero fingerprint. Rows with equal ids are ordered by text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, which still lacks its successor
        for batch in slices(batches):
            now = list(zip(*(batch[c].to_pylist() for c in ("bucket", "follows", "doc_id", "text"))))
            run = ([held] if held else []) + now
            held = run[-1]
            pairs = [(a, b) for a, b in zip(run, run[1:]) if not a[1] and a[0] == b[0]]
            if not pairs:
                continue
            texts = [a[3] for a, _ in pairs]
            after = [b[3] for _, b in pairs]
            edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, after)]
            own, of_edited, of_next = (fingerprints(x) for x in (texts, edited, after))
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array(map(len, texts), pa.int64()),
                 pa.array(edited), pa.array(packed(own)), pa.array(packed(of_edited)),
                 pa.array(likeness(own, of_edited)), pa.array(likeness(own, of_next))],
                names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])

    return in_order(text_of(docs, id_col, text_col), buckets).mapInArrow(rows, FINGERPRINTED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return fingerprint_with_neighbours(docs).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
