"""Text-cleaning column expressions.

The cleaning chain turns a post's text into a list of clean tokens:
contractions expanded, tokenized, lower-cased, stop words and punctuation
dropped, nouns lemmatized. Every step is a JVM-side column expression over
strings and arrays (``regexp_extract_all``, ``transform``, ``filter``), so
it runs inside whole-stage code generation with no Python round trip. The
language data comes from small lookup tables, passed in as literals.
"""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's string.punctuation: a token that is a substring of it (so "!",
# "()" or "") is dropped; "..." and curly quotes are not substrings and stay.
PUNCTUATION = string.punctuation

# Apostrophe look-alikes folded to "'" before contractions are looked up.
_APOSTROPHES = "’‘ʼ′"

# Runs that cover the whole text: letter runs joined by apostrophes (the
# shape of a contraction), or runs of anything else.
_CONTRACTION_RUNS = r"[A-Za-z]+(?:'[A-Za-z]+)*|[^A-Za-z]+"

# What counts as one token of a short post. The first that fits wins.
TOKEN_PATTERN = "(?U)" + "|".join([
    r"https?://\S+",                     # a link, to the next white space
    r"[@#]\w+",                          # a handle or a topic
    r"<3|[:;=]-?[()DP|/](?!\w)",         # a heart or a face
    r"\d+(?:[.,:/]\d+)+\w*",             # a clock time, date or amount, with its unit: 8:00pm
    r"\w+(?:['-]\w+)*",                 # a word or number, with what apostrophes and hyphens join
    r"\.{2,}",                          # trailing off
    r"\S",                              # any other sign by itself
])


def dictionary(mapping: dict[str, str] | dict[str, float], value_type: str = "string") -> Callable[[Column], Column]:
    """A function that looks a string column up in ``mapping``; null where it isn't listed.

    Spark searches a map from its start. The entries are therefore dealt by checksum into
    maps of about four, so that a lookup costs the same for any size. They reach Spark as one JSON
    constant, which the optimizer turns into the maps before any row is read.
    """
    n = max(1, len(mapping) // 4)
    maps: list[dict] = [{} for _ in range(n)]
    for key, value in mapping.items():
        maps[zlib.crc32(key.encode()) % n][key] = value
    table = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{value_type}>>")
    return lambda word: F.try_element_at(F.get(table, (F.crc32(word.cast("binary")) % n).cast("int")), word)


def fold_apostrophes(text: Column) -> Column:
    """Replace curly and modifier apostrophes by the straight one."""
    return F.translate(text, _APOSTROPHES, "'" * len(_APOSTROPHES))


def expand_contractions(text: Column, contractions: dict[str, str]) -> Column:
    """Rewrite contractions (``can't`` -> ``cannot``) and keep all other text.

    ``contractions`` maps lower-case short forms with a straight apostrophe
    to their expansions. Matching ignores case; an all-capital short form
    gets an all-capital expansion and a capitalised one a capitalised one.
    """
    lookup = dictionary(contractions)
    runs = F.regexp_extract_all(fold_apostrophes(text), F.lit(_CONTRACTION_RUNS), 0)

    def rewrite(run: Column) -> Column:
        expanded = lookup(F.lower(run))
        first = F.substring(run, 1, 1)
        cased = (F.when(run == F.upper(run), F.upper(expanded))
                  .when(first == F.upper(first),
                        F.concat(F.upper(F.substring(expanded, 1, 1)),
                                 F.substring(expanded, 2, 1 << 30)))
                  .otherwise(expanded))
        return F.coalesce(cased, run)

    return F.when(text.isNotNull(), F.array_join(F.transform(runs, rewrite), ""))


def tokenize(text: Column) -> Column:
    """Split text into tokens; links, handles, topics, faces, times and joined words stay whole."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    """Lower-case every token."""
    return F.transform(tokens, F.lower)


def remove_stop_words(tokens: Column, stop_words: list[str]) -> Column:
    """Drop stop words, keeping order and repeats of the other tokens."""
    if not stop_words:
        return tokens
    stop = sorted(set(stop_words))
    return F.filter(tokens, lambda t: ~t.isin(stop))


def remove_punctuation(tokens: Column, punctuation: str = PUNCTUATION) -> Column:
    """Drop tokens that are substrings of the punctuation string."""
    return F.filter(tokens, lambda t: ~F.lit(punctuation).contains(t))


def lemmatize_tokens(tokens: Column, lemmas: dict[str, str]) -> Column:
    """Replace each token found in ``lemmas`` by its lemma; others pass through."""
    lookup = dictionary(lemmas)
    return F.transform(tokens, lambda t: F.coalesce(lookup(t), t))
