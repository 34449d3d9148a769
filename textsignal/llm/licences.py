"""Licence notices in documents, found through a positional index of rare words.

Each notice is indexed by those of its words that the fewest documents hold.
Where a document has such a word, the notice's place follows from the word's
position in it; the other rare words must then stand at their own places, and
the notice's key phrase must be there word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import text_of
from textsignal.sources.tables import table_path

# Phrases that name a licence; every place of each is counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices by label: the wording, and within it the phrase that must stand there unchanged.
NOTICES = [
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_WORDS = 4      # words of a notice in the index
SAME_PLACE = 0.5    # share of them that must stand at their places


def spaced(text: Column) -> Column:
    """The text's words, lower-cased and with one blank before and after each."""
    return F.concat(F.lit(" "), F.trim(F.lower(F.regexp_replace(text, BETWEEN_WORDS, " "))), F.lit(" "))


def document_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of a few given words occurs between blanks."""
    held = F.array_intersect(F.split(F.lower("text"), " "), F.array(*map(F.lit, words)))
    counted = texts.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return dict.fromkeys(words, 0) | {r["word"]: r["n"] for r in counted.collect()}


def rarest(words: list[str], frequency: dict[str, int], n: int) -> list[int]:
    """Positions of the ``n`` words that the fewest documents hold; ties by position."""
    return sorted(sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))[:n])


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def places(words: Column, notice: list[str], key: list[str], index: list[int], need: int) -> Column:
    """First words (from 0) of the notice's places in a document's array of words.

    A place is proposed by any of the indexed words, as the difference of the
    two positions, and kept if enough indexed words and the key phrase agree.
    """
    at = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
    # Whichever `need` of the indexed words agree, one of these is among them.
    proposing = index[:len(index) - need + 1]

    def starts(p: int) -> Column:
        return F.array_compact(F.transform(words, lambda w, i: F.when(w == notice[p], i - p)))

    proposed = F.array_distinct(F.concat(*map(starts, proposing)))

    def holds(start: Column) -> Column:
        there = lambda p: F.coalesce(F.get(words, start + p) == notice[p], F.lit(False))
        phrase = all_of([there(p) for p in range(at, at + len(key))])
        return phrase & (sum((there(p).cast("int") for p in index), F.lit(0)) >= need)

    return F.filter(proposed, holds)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every document.

    Words are runs of digits, letters and non-ASCII characters, lower-cased.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined; empty without any) and ``score``, the share of the best
    notice's rare words that stand at their places (1 for a base phrase).
    Null and empty texts have no words and no labels.
    """
    texts = text_of(docs, id_col, text_col)
    base = [(label, phrase.split(), phrase.split()) for phrase, label in BASE_PHRASES.items()]
    notices = base + [(label, text.split(), key.split()) for label, text, key in NOTICES]
    frequency = document_frequencies(texts, sorted({w for _, words, _ in notices for w in words}))

    hints, found = set(), []
    for i, (label, words, key) in enumerate(notices):
        index = rarest(words, frequency, 1 if i < len(base) else RARE_WORDS)
        need = max(1, round(SAME_PLACE * len(index)))
        hints.add(words[rarest(key, frequency, 1)[0] + next(
            j for j in range(len(words)) if words[j:j + len(key)] == key)])
        found.append((label, places(F.col("words"), words, key, index, need), index, words))

    # Only documents that hold the rarest word of some key phrase are searched.
    hinted = reduce(lambda a, b: a | b, [F.contains("spaced", F.lit(f" {w} ")) for w in sorted(hints)])
    none = F.array().cast("array<int>")
    out = (texts.select("doc_id", spaced(F.col("text")).alias("spaced"))
           .select("doc_id", hinted.alias("hinted"), F.split(F.trim("spaced"), " ").alias("parts"))
           .select("doc_id", F.when(F.get("parts", F.lit(0)) == "", 0).otherwise(F.size("parts")).cast("long").alias("n_words"),
                   F.when(F.col("hinted"), F.col("parts")).alias("words"))
           .select("doc_id", "n_words", "words", *[
               F.when(F.col("words").isNotNull(), at).otherwise(none).alias(f"at_{i}")
               for i, (_, at, _, _) in enumerate(found)]))

    def share(i: int) -> Column:
        _, _, index, words = found[i]
        same = lambda s: sum((F.coalesce(F.get("words", s + p) == words[p], F.lit(False)).cast("double")
                              for p in index), F.lit(0.0)) / len(index)
        return F.coalesce(F.array_max(F.transform(f"at_{i}", same)), F.lit(0.0))

    def joined(which: range) -> Column:
        labels = [F.when(F.size(f"at_{i}") > 0, F.lit(found[i][0])) for i in which]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    starts = F.concat(*[F.col(f"at_{i}") for i in range(len(base))])
    return out.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(range(len(base))).alias("base_labels"), joined(range(len(found))).alias("labels"),
        F.greatest(*map(share, range(len(found)))).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
