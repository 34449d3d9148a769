"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A language's profile lists its most frequent letter n-grams in order. A
document gets the language whose profile is least out of place: the sum, over
the document's own most frequent n-grams, of how far each one's rank differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textsignal.llm.shared import text_of
from textsignal.llm.words import slices
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

PROFILE = 400          # n-grams in a profile
SAMPLE = 4_000         # labelled documents per language that a profile is learned from, about
UNKNOWN = "und"
CODES = 1 << 16        # n-grams are told apart by 16 bits of a hash

_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _LETTERS[0]


def gram_counts(text: str) -> np.ndarray:
    """Counts of the n-grams of 1 to 3 signs of a whole text, by code.

    Letters are lower-cased; each stretch of other characters is one blank,
    which may begin or end an n-gram but not stand inside it or alone.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    signs = np.concatenate([[0], np.where(is_letter, points, 0)[keep], [0]]).astype(np.uint32)
    one = signs * np.uint32(2654435761)
    two = (one[:-1] ^ (signs[1:] * np.uint32(2246822519) + np.uint32(97)))
    three = (two[:-1] * np.uint32(3266489917)) ^ (signs[2:] * np.uint32(668265263) + np.uint32(193))
    at = signs > 0
    codes = np.concatenate([one[at], two[at[:-1] | at[1:]], three[at[1:-1]]])
    codes ^= codes >> np.uint32(15)
    return np.bincount((codes * np.uint32(2246822519)) >> np.uint32(16), minlength=CODES)


def most_frequent(counts: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """Codes of the ``n`` largest counts, in order; ties by code."""
    there = np.flatnonzero(counts)
    keys = counts[there] * CODES + (CODES - 1 - there)
    if len(keys) > n:
        keys = np.partition(keys, len(keys) - n)[-n:]
    return CODES - 1 - np.sort(keys)[::-1] % CODES


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                   sample: int = SAMPLE, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of each language in ``lang_col``, from about ``sample`` documents a language.

    Documents are drawn by a hash of their id and text; their whole texts are
    counted by the executors, and only the profiles (``size`` codes a language)
    reach the driver. Rows without language or text are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.lit("sample")).alias("draw")).where(
        "lang is not null and text is not null")
    rates = {r["lang"]: min(1.0, sample / r["n"]) for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not rates:
        return {}
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                totals[lang] = totals.get(lang, 0) + gram_counts(text.as_py())
        for lang, counts in totals.items():
            there = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(there), pa.string()), pa.array(there, pa.int64()),
                                              pa.array(counts[there], pa.int64())], names=["lang", "code", "n"])

    drawn = docs.where(F.pmod("draw", F.lit(1_000_000)) < rate * 1_000_000).select("lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = (drawn.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code")
           .agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= size))
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                      text_col: str = "text", size: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document, from its whole text alone.

    The score is 1 when the document's n-grams stand exactly where the profile
    has them and 0 when it has none of them. Texts that are null or have no letter are
    ``und`` with score 0, as is everything when no profile was learned. Equal
    distances go to the alphabetically first language.
    """
    ship_package(docs.sparkSession)
    langs = sorted(profiles)
    ranks = np.full((len(langs), CODES), size, np.int16)
    for i, lang in enumerate(langs):
        ranks[i, profiles[lang]] = np.arange(len(profiles[lang]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, scores = [], []
            for text in batch["text"]:
                own = most_frequent(gram_counts(text.as_py()), size) if langs else ()
                if not len(own):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                away = np.minimum(np.abs(ranks[:, own] - np.arange(len(own))), size)
                away[ranks[:, own] == size] = size
                total = away.sum(axis=1)
                found.append(langs[int(total.argmin())])
                scores.append(1 - float(total.min()) / (size * len(own)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return text_of(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: every fifth by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_language(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
