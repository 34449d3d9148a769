"""Tokens, terms and nouns against plain Python counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from textsignal.functions import text as tx
from textsignal.operators import vocabulary
from textsignal.plans import study
from textsignal.plans.study import Study


def test_tokens_of_a_post(spark):
    """A made-up post with the signs that posts are full of."""
    text = "Meet at 8pm or 8:00pm, do: it's WELL-known! :) <3 #Topic @who... http://t.co/x1 3.5% 8days\n\tnaïve"
    tokens = spark.range(1).select(tx.tokenize(F.lit(text)).alias("t")).first()["t"]
    assert tokens == ["Meet", "at", "8pm", "or", "8:00pm", ",", "do", ":", "it's", "WELL-known", "!", ":)", "<3", "#Topic",
                      "@who", "...", "http://t.co/x1", "3.5", "%", "8days", "naïve"]


@pytest.mark.parametrize("size", [0, 1, 3, 20_000])
def test_dictionary_finds_every_entry_and_nothing_else(spark, size):
    entries = {f"wört'\"{i}": f"lemma {i}" for i in range(size)}
    look_up = tx.dictionary(entries)
    words = spark.range(size + 5).select(F.concat(F.lit("wört'\""), F.col("id")).alias("w"))
    got = {r["w"]: r["l"] for r in words.select("w", look_up(F.col("w")).alias("l")).collect()}
    assert {w for w, v in got.items() if v is not None} == set(entries)
    assert all(got[w] == v for w, v in entries.items())


@pytest.fixture(scope="module")
def training(spark, sf_small):
    """Label and tokens of every training post, and the nouns of the lexicon."""
    st = Study(spark, sf_small)
    posts = [(r["post_id"], r["label"], r["tokens"]) for r in st.post_tokens().where("split = 'train'").collect()]
    return posts, {r["term"] for r in st.inputs.lookup("term_lexicon").where("tag = 'NN'").collect()}


def ranked(counts, k):
    return sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:k]


def test_term_and_noun_counts(spark, sf_small, training):
    posts, nouns = training
    words = Counter(t for _, _, tokens in posts for t in tokens)
    named = Counter({t: n for t, n in words.items() if t in nouns})
    assert {(r["term"], r["n"]) for r in study.term_frequency(spark, sf_small).collect()} == set(words.items())
    assert {(r["term"], r["n"]) for r in study.noun_frequency(spark, sf_small).collect()} == set(named.items())

    by_label = Counter((t, label) for _, label, tokens in posts for t in tokens)
    totals = Counter(label for _, label, tokens in posts for _ in tokens)
    for r in study.term_frequency_by_label(spark, sf_small).collect():
        assert r["n"] == by_label.pop((r["term"], r["label"])) and r["share"] == pytest.approx(r["n"] / totals[r["label"]])
    assert not by_label

    vocabulary_rows = sorted(study.build_vocabulary(spark, sf_small).collect(), key=lambda r: r["idx"])
    assert [(r["term"], r["n"]) for r in vocabulary_rows] == ranked(words, 2500)

    tops = study.top_terms(spark, sf_small).orderBy("kind", "rank").collect()
    for kind, counts in (("word", words), ("noun", named)):
        mine = [r for r in tops if r["kind"] == kind]
        assert [(r["term"], r["n"]) for r in mine] == ranked(counts, 50)
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))

    cloud = study.term_cloud_weights(spark, sf_small).collect()
    for kind, counts, k in (("word", words, 1000), ("noun", named, 2000)):
        most = max(counts.values())
        assert {(r["term"], r["n"]) for r in cloud if r["kind"] == kind} == set(ranked(counts, k))
        assert all(r["weight"] == pytest.approx(r["n"] / most) for r in cloud if r["kind"] == kind)


def test_nouns_keep_their_places(spark, sf_small, training):
    posts, nouns = training
    expected = Counter((post, i, t) for post, _, tokens in posts for i, t in enumerate(tokens) if t in nouns)
    assert Counter((r["post_id"], r["pos"], r["term"]) for r in study.extract_nouns(spark, sf_small).collect()) == expected


def test_estimated_counts_keep_their_bounds(spark):
    """Far more terms than a sketch has room for, many of them near the reported share."""
    rows = spark.range(0, 3_000_000, 1, 12).select(F.when(F.col("id") % 3 == 0, F.concat(F.lit("r"), F.col("id"))).when(
        F.col("id") % 3 == 1, F.concat(F.lit("f"), F.floor(F.sqrt("id")))).otherwise(F.lit("hot")).alias("term"))
    exact = {r["term"]: r["n"] for r in rows.groupBy("term").agg(F.count("*").alias("n")).where("n > 100").collect()}
    got = {r["term"]: r["n_est"] for r in vocabulary.approx_term_frequency(rows).collect()}
    total = 3_000_000
    assert all(t in got for t, n in exact.items() if n >= 0.001 * total)
    assert all(exact.get(t, 0) >= 0.0008 * total and abs(n - exact[t]) <= 0.0002 * total for t, n in got.items())
    assert vocabulary.approx_term_frequency(rows.limit(0)).count() == 0
