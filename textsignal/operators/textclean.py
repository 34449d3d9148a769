"""Clean-token pipeline and the language lookups it needs.

The lookups (contractions, stop words, a part-of-speech lexicon and
irregular plurals) are small fixed-size tables supplied by the caller. They
are turned into literal maps and lists once, after a size check, so the
cleaning of every post is a narrow, shuffle-free projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsignal.functions import text as tx

# The largest lookup table that is sent along with the plan, some 100 MB. Language lookups are
# dictionaries, not data: no language has more word forms than this in use.
MAX_LOOKUP_ROWS = 4_000_000

# Noun inflection rules of English morphology (WordNet's noun detachment
# rules): an inflected ending and the ending of its base form.
NOUN_SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)

NOUN_TAG = "NN"


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"{what} has more than {MAX_LOOKUP_ROWS} rows; not a lookup table")
    return rows


def lemma_table(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Inflected form -> noun lemma, for every form whose lemma differs.

    Candidates of a form: its irregular-plural lemma if listed (which then
    wins); otherwise the form itself when the lexicon tags it as a noun, and
    every base form a suffix rule gives that the lexicon tags as a noun. The
    shortest candidate wins (ties: smallest string). The table is generated
    from the lexicon side, so its size is bounded by the lexicon, not by the
    words seen in posts.
    """
    nouns = lexicon.where(F.col("tag") == NOUN_TAG).select(F.col("term").alias("lemma")).distinct()
    rules = F.explode(F.array(*[F.struct(F.lit(s).alias("suffix"), F.lit(b).alias("base"))
                                for s, b in NOUN_SUFFIX_RULES]))
    inflected = (nouns.select("lemma", rules.alias("r"))
                 .where(F.col("lemma").endswith(F.col("r.base"))
                        & (F.length("lemma") > F.length("r.base")))
                 .select(F.concat(F.expr("substring(lemma, 1, length(lemma) - length(r.base))"),
                                  F.col("r.suffix")).alias("term"), "lemma"))
    own = nouns.select(F.col("lemma").alias("term"), "lemma")
    ranked = (inflected.unionByName(own)
              .groupBy("term")
              .agg(F.min(F.struct(F.length("lemma").alias("len"), F.col("lemma"))).alias("best"))
              .select("term", F.col("best.lemma").alias("lemma")))
    regular = ranked.join(exceptions.select("term"), "term", "left_anti")
    return regular.unionByName(exceptions.select("term", "lemma")).where(F.col("term") != F.col("lemma"))


@dataclass(frozen=True)
class Lookups:
    """Language lookups as driver-side literals, each bounded in size."""

    contractions: dict[str, str]
    stop_words: list[str]
    lemmas: dict[str, str]
    nouns: frozenset[str]

    @classmethod
    def from_tables(cls, contraction_map: DataFrame, stop_terms: DataFrame,
                    term_lexicon: DataFrame, lemma_exceptions: DataFrame) -> "Lookups":
        contractions = {r["short"]: r["expanded"]
                        for r in _bounded_collect(contraction_map, "contraction_map")}
        stop = [r["term"] for r in _bounded_collect(stop_terms, "stop_terms")]
        lemmas = {r["term"]: r["lemma"]
                  for r in _bounded_collect(lemma_table(term_lexicon, lemma_exceptions), "lemma table")}
        nouns = frozenset(r["term"] for r in _bounded_collect(
            term_lexicon.where(F.col("tag") == NOUN_TAG).select("term"), "noun lexicon"))
        return cls(contractions, stop, lemmas, nouns)


def clean_tokens(text, lookups: Lookups):
    """Column of clean tokens for a text column (the whole cleaning chain)."""
    expanded = tx.expand_contractions(text, lookups.contractions)
    tokens = tx.tokenize(expanded)
    tokens = tx.lowercase_tokens(tokens)
    tokens = tx.remove_stop_words(tokens, lookups.stop_words)
    tokens = tx.remove_punctuation(tokens)
    return tx.lemmatize_tokens(tokens, lookups.lemmas)


def add_clean_tokens(posts: DataFrame, lookups: Lookups, text_col: str = "text",
                     out_col: str = "tokens") -> DataFrame:
    """Add the clean token list of each post's text."""
    return posts.withColumn(out_col, clean_tokens(F.col(text_col), lookups))
