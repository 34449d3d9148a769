"""Near-duplicate lines by a deletion-neighbourhood join.

Two lines are near if one word was replaced, added or left out. Then deleting
that word from the longer line (or from both) gives the same text. Every line
emits hashed keys of its texts with one word less, and of itself with a gap at
each place; lines with an equal key are compared, and the earliest stays.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textsignal.llm.shared import stored
from textsignal.sources.tables import table_path

NEAR_WORDS = 5      # from here on lines with one different word are duplicates too


def is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n\f\v")) == ""


def halves(line: str, n: str) -> Column:
    """Hashes that two lines within one edit share: an edit leaves the first or the last half alone.

    Halves are measured for the longer line of a pair, so each line has them
    for its own length and for one word more.
    """
    return F.expr("array(" + ", ".join(
        f"xxhash64({size}, {side}1, substring_index({line}, ' ', {side}(({size} - 1) div 2)))"
        for size in (n, f"{n} + 1") for side in ("+", "-")) + ")")


def lines_of(docs: DataFrame) -> DataFrame:
    """One row per line that takes part: its place ``at``, two hashes of the whole and those of its halves."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(~is_blank(F.col("line"))).select("*", F.size(F.split("line", " ")).alias("n"))
    return lines.select(F.struct("doc_id", "line_no").alias("at"), F.xxhash64("line").alias("hash"),
                        F.xxhash64(F.lit(1), "line").alias("hash2"),
                        F.when(F.col("n") >= NEAR_WORDS, halves("line", "n")).alias("halves"))


def with_possible_partner(distinct: DataFrame) -> DataFrame:
    """Lines that share a half with another line.

    Only these can be near another line, so only their texts are looked at.
    They are numbered in the order of their places: ``id`` grows with ``at``.
    """
    half = distinct.select("at", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    return (half.join(shared, "half", "left_semi").select("at").distinct().orderBy("at")
            .withColumn("id", F.monotonically_increasing_id()))


def texts_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the words of the lines at the given places."""
    by_doc = places.groupBy(F.col("at.doc_id").alias("of")).agg(
        F.collect_list(F.struct("at", "id")).alias("places"))
    # The places grow with the documents, so they are never broadcast, however few they are at first.
    found = (docs.join(by_doc.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")))
             .select("places", F.split("text", "\n").alias("lines"))
             .select(F.explode(F.transform("places", lambda p: F.struct(
                 p["at"].alias("at"), p["id"].alias("id"), F.get("lines", p["at"]["line_no"]).alias("line")))).alias("p")))
    return found.select("p.at", "p.id", F.split("p.line", " ").alias("words")).dropDuplicates(["id"])


def deletion_keys(lines: DataFrame) -> DataFrame:
    """Keys of each line with one word deleted, and of the whole line with a gap at each place.

    A key is made of two sums: over the words before the place, numbered from
    the start, and over those behind it, numbered from the end. So all keys of
    a line take one pass, however long it is.
    """
    part = lambda *what: F.shiftrightunsigned(F.xxhash64(*what), 24)
    words = lines.repartition("id").select("id", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    words = words.select("id", "n", "i", part("word", "i").alias("a"), part("word", F.col("n") - F.col("i")).alias("b"))
    so_far = Window.partitionBy("id").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Behind a place stands what the whole line has, less what came so far.
    whole = Window.partitionBy("id").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = words.select("id", "n", "i", "a", "b", (F.sum("a").over(so_far) - F.col("a")).alias("left"),
                        (F.sum("b").over(whole) - F.sum("b").over(so_far)).alias("right"))
    without = F.xxhash64("left", "right", F.col("n") - 1)
    gap = F.xxhash64("left", F.col("right") + F.col("b"), "n")
    last = F.xxhash64(F.col("left") + F.col("a"), F.lit(0).cast("long"), "n")
    return sums.select("id", F.explode(F.when(F.col("i") < F.col("n") - 1, F.array(without, gap))
                                       .otherwise(F.array(without, gap, last))).alias("key"))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one replaced, added or missing word."""
    longer = F.greatest(F.size(a), F.size(b))

    def shared_start(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(first == 0, longer).otherwise(first - 1)

    return shared_start(a, b) + shared_start(F.reverse(a), F.reverse(b)) >= longer - 1


def near_earlier(lines: DataFrame) -> DataFrame:
    """Places of the lines that have an earlier line within one edit.

    Each line is compared with the earliest one of every key it has, never with
    all of them: lines that share a key are within one edit of each other.
    """
    keys = deletion_keys(lines)
    first = (keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").select("key", "first"))
    pairs = keys.join(first, "key").where("first < id").select("id", "first").distinct()
    earlier = lines.select(F.col("id").alias("first"), F.col("words").alias("first_words"))
    return (pairs.join(lines, "id").join(earlier, "first")
            .where(one_edit_apart(F.col("words"), F.col("first_words"))).select("at").distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line that an earlier line repeats, exactly or but for one word.

    Lines are compared across and within documents, words being what blanks
    separate; earlier means a smaller (id, line number). Blank lines always
    stay, and lines of fewer than five words go only if they are equal: with so
    few words, one of them makes another line. All columns of ``docs`` come back, the text without its
    repeated lines, plus ``n_lines_removed``, which replaces a column of that name. Null texts stay null. Rows that
    share an id count as one document, null ids too.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    distinct = stored(lines_of(given).groupBy("hash", "hash2").agg(F.min(F.struct("at", "halves")).alias("first"))
                      .select("first.*"), "lines")
    candidates = stored(texts_at(given, stored(with_possible_partner(distinct), "places")), "near-lines")
    kept = (distinct.select("at").join(near_earlier(candidates), "at", "left_anti")
            .groupBy(F.col("at.doc_id").alias("_kept_id")).agg(F.collect_list("at.line_no").alias("_kept")))

    names = [c for c in docs.columns if c != "n_lines_removed"]
    # Under a name of its own, whatever the other columns are called.
    rows = docs.select(F.struct(*names).alias("row"), F.split(F.col(text_col), "\n").alias("lines"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(numbers, lambda i: is_blank(F.get("lines", i)))
    staying = F.array_sort(F.array_union(blank, F.coalesce("_kept", F.array().cast("array<int>"))))
    text = F.array_join(F.transform("staying", lambda i: F.get("lines", i)), "\n")
    return (rows.join(kept.hint("merge"), F.col("row")[id_col].eqNullSafe(F.col("_kept_id")), "left")
            .withColumn("staying", staying)
            .select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
                    F.coalesce(F.size("lines") - F.size("staying"), F.lit(0)).cast("long").alias("n_lines_removed")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones hold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_lines(docs).select("doc_id", "text", "n_lines_removed")
