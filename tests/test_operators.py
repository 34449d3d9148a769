"""Edge cases of the relational, text and evaluation operators on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textsignal.functions import text as tx
from textsignal.functions.time import parse_post_timestamp
from textsignal.operators import evaluation as ev
from textsignal.operators import ingest, labels, sampling, summaries, vocabulary
from textsignal.operators.ordering import ordered_positions
from textsignal.operators.textclean import lemma_table


def test_parse_post_timestamp(spark):
    rows = [("Tue Jun 16 21:30:00 +0000 2015",), ("tue jun 16 21:30:00 +0000 2015",),
            ("Tue Feb 30 21:30:00 +0000 2015",), ("yesterday",), ("",), (None,),
            ("Tue  Jun 16 21:30:00 +0000 2015",), ("2016-13-45 25:61:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(parse_post_timestamp(F.col("c"))).collect()]
    assert got[0] == got[1] == dt.datetime(2015, 6, 16, 21, 30)
    assert got[2:] == [None] * 6


def test_direction_labels(spark):
    prices = spark.createDataFrame(
        [("X", dt.date(2020, 1, d), c) for d, c in [(2, 15.0), (3, 15.0), (6, 14.0), (7, 16.0)]]
        + [("X", dt.date(2020, 1, 8), float("nan")), ("X", dt.date(2020, 1, 9), None),
           ("X", dt.date(2020, 1, 7), 16.0)],
        "symbol string, trade_date date, close double")
    got = labels.label_trading_days(prices).orderBy("trade_date").select("label").collect()
    assert [r[0] for r in got] == [0, 1, 0, 1]


def _label(spark, times, direction="backward"):
    prices = spark.createDataFrame(
        [("VLX", dt.date(2015, 6, d), float(d)) for d in (15, 16, 17, 18, 19, 22)]
        + [("VLX", dt.date(2016, 1, d), float(d)) for d in (4, 5, 6)],
        "symbol string, trade_date date, close double")
    posts = spark.createDataFrame([(i, t, "hi") for i, t in enumerate(times)],
                                  "post_id long, created_at timestamp, text string")
    out = labels.label_posts(posts, labels.label_trading_days(prices), shift=3, start=None,
                             direction=direction)
    got = {r["post_id"]: r["label_date"] for r in out.collect()}
    return [got.get(i) for i in range(len(times))]


def test_asof_label_dates_follow_new_york_date(spark):
    summer = [dt.datetime(2015, 6, 17, 0, 59, 59), dt.datetime(2015, 6, 17, 1, 0, 0)]
    assert _label(spark, summer) == [dt.date(2015, 6, 16), dt.date(2015, 6, 17)]
    winter = [dt.datetime(2016, 1, 6, 1, 59, 59), dt.datetime(2016, 1, 6, 2, 0, 0)]
    assert _label(spark, winter) == [dt.date(2016, 1, 5), dt.date(2016, 1, 6)]


def test_asof_weekend_and_ends(spark):
    saturday = [dt.datetime(2015, 6, 20, 16, 0)]
    assert _label(spark, saturday) == [dt.date(2015, 6, 19)]
    assert _label(spark, saturday, "forward") == [dt.date(2015, 6, 22)]
    ends = [dt.datetime(2015, 6, 1, 12, 0), dt.datetime(2017, 1, 1, 12, 0)]
    assert _label(spark, ends) == [None, dt.date(2016, 1, 6)]


def test_asof_equals_interleave_and_forward_fill(spark):
    """The calendar join equals sorting posts and prices together and filling forward."""
    times = [dt.datetime(2015, 6, 15, 3) + dt.timedelta(hours=7 * i) for i in range(80)]
    got = _label(spark, times)
    days = sorted([dt.date(2015, 6, d) for d in (15, 16, 17, 18, 19, 22)]
                  + [dt.date(2016, 1, d) for d in (4, 5, 6)])
    import zoneinfo
    ny = zoneinfo.ZoneInfo("America/New_York")
    for t, label_date in zip(times, got):
        local = (t + dt.timedelta(hours=3)).replace(tzinfo=dt.timezone.utc).astimezone(ny).date()
        prior = [d for d in days if d <= local]
        assert label_date == (prior[-1] if prior else None)


def test_dedupe_keeps_earliest(spark):
    t0, t1 = dt.datetime(2016, 1, 1, 10), dt.datetime(2016, 1, 2, 10)
    rows = [(2, 7, "Wed Jan 01 10:00:00 +0000 2016", "same", False, False, False, 1, 2),
            (1, 7, "Thu Jan 02 10:00:00 +0000 2016", "same", False, False, False, 1, 2),
            (3, 7, "Wed Jan 01 10:00:00 +0000 2016", None, False, False, False, 1, 2),
            (4, 7, "Wed Jan 01 10:00:00 +0000 2016", None, False, False, False, 1, 2),
            (5, 7, "garbage", "other", False, False, False, 1, 2)]
    archive = spark.createDataFrame(rows, "post_id long, account_id long, created_at string, "
                                    "text string, truncated boolean, is_quote_status boolean, "
                                    "retweeted boolean, retweet_count long, favorite_count long")
    parsed = ingest.parse_archive(archive)
    kept = {r["post_id"]: r["created_at"] for r in ingest.dedupe_posts(parsed).collect()}
    assert kept == {2: t0, 3: t0}
    assert [r["post_id"] for r in ingest.quarantined_rows(parsed).collect()] == [5]
    groups = {r["kept_post_id"]: (r["rows"], r["distinct_ids"], r["last_at"])
              for r in ingest.duplicate_groups(parsed).collect()}
    assert groups == {2: (2, 2, t1), 3: (2, 2, t0)}


def test_kept_posts_filters(spark):
    texts = [None, "", "@a: hi", "hi @a https://x.co", "note: hi @a", "hi @a\nnote: x"]
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    assert sorted(r[0] for r in labels.kept_posts(df).collect()) == [1, 4, 5]


def test_style_counts(spark):
    df = spark.createDataFrame([("I love the U.S.A. BIG!!",), ("CAFÉ éA US",), ("",),
                                ("@x @ y@ z #a##b",)], "text string")
    got = [tuple(r) for r in summaries.add_style_counts(df).select(*summaries.STYLE_NAMES).collect()]
    assert got[0] == (5, 2, 0, 0, 7)
    assert got[1][0] == 1
    assert got[2] == (0, 0, 0, 0, 0)
    assert got[3][2:4] == (3, 1)


def test_text_steps(spark):
    df = spark.createDataFrame([(["the", "win", "win"], ["!", "()", "...", "’", "ok"])],
                               "a array<string>, b array<string>")
    row = df.select(tx.remove_stop_words(F.col("a"), ["the"]).alias("a"),
                    tx.remove_punctuation(F.col("b")).alias("b")).first()
    assert row["a"] == ["win", "win"]
    assert row["b"] == ["...", "’", "ok"]


def test_contractions_and_tokens(spark):
    df = spark.createDataFrame([("We can’t WAIT!! Don't go @bob #deals http://x.co/a 8:00 :)",)], "t string")
    expanded = df.select(tx.expand_contractions(F.col("t"), {"can't": "cannot", "don't": "do not"})).first()[0]
    assert expanded == "We cannot WAIT!! Do not go @bob #deals http://x.co/a 8:00 :)"
    tokens = df.select(tx.tokenize(F.lit(expanded))).first()[0]
    assert tokens == ["We", "cannot", "WAIT", "!", "!", "Do", "not", "go", "@bob", "#deals",
                      "http://x.co/a", "8:00", ":)"]


def test_lemmas(spark):
    lexicon = spark.createDataFrame([("story", "NN"), ("glass", "NN"), ("box", "NN"), ("ran", "VB")],
                                    "term string, tag string")
    exceptions = spark.createDataFrame([("men", "man")], "term string, lemma string")
    table = {r["term"]: r["lemma"] for r in lemma_table(lexicon, exceptions).collect()}
    assert table["stories"] == "story"
    assert table["glasses"] == "glass"
    assert table["boxes"] == "box"
    assert table["men"] == "man"
    assert "ran" not in table and "story" not in table
    df = spark.createDataFrame([(["stories", "ran", "zzz"],)], "t array<string>")
    assert df.select(tx.lemmatize_tokens(F.col("t"), table)).first()[0] == ["story", "ran", "zzz"]


def test_bag_of_words(spark):
    posts = spark.createDataFrame([(1, ["a", "a", "z", "b"])], "post_id long, tokens array<string>")
    vocab = spark.createDataFrame([(0, "b"), (1, "a")], "idx int, term string")
    got = {r["term"]: r["n"] for r in vocabulary.bag_of_words(vocabulary.token_rows(posts), vocab).collect()}
    assert got == {"a": 2, "b": 1}


def test_resample_daily_fills_gaps(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 5),), (dt.datetime(2020, 1, 3, 5),)],
                               "shifted_at timestamp")
    got = [(r["day"].day, r["posts"]) for r in summaries.resample_daily(df).orderBy("day").collect()]
    assert got == [(1, 1), (2, 0), (3, 1)]


def test_density_histogram(spark):
    values = spark.createDataFrame([("m", float(v)) for v in (0, 0, 1, 2, 4)], "measure string, value double")
    got = summaries.density_histogram(values, {"m": 1}).orderBy("bin").collect()
    assert [round(r["density"], 6) for r in got] == [0.4, 0.2, 0.2, 0.2]
    const = spark.createDataFrame([("m", 3.0)] * 2, "measure string, value double")
    got = summaries.density_histogram(const, {"m": 1}).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in got] == [(2.5, 2.8333333333333335, 0), (2.8333333333333335, 3.1666666666666665, 2), (3.1666666666666665, 3.5, 0)]


def test_summary_median(spark):
    values = spark.createDataFrame([("m", float(v)) for v in (5, 1, 3, 2)], "measure string, value double")
    row = summaries.summary_stats(values).first()
    assert (row["mean"], row["median"], row["max"]) == (2.75, 2.5, 5.0)


def test_test_quotas():
    assert sampling.test_quotas({0: 60, 1: 40}) == {0: 18, 1: 12}
    assert sum(sampling.test_quotas({0: 7, 1: 4}).values()) == 4


def test_split_and_folds_are_stable(spark):
    rows = [(i, i % 3 == 0 and 1 or 0, dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i)) for i in range(100)]
    df = spark.createDataFrame(rows, "post_id long, label int, shifted_at timestamp")
    a = {r["post_id"]: r["split"] for r in sampling.stratified_split(df).collect()}
    b = {r["post_id"]: r["split"] for r in sampling.stratified_split(df.repartition(7)).collect()}
    assert a == b
    test = [p for p, s in a.items() if s == "test"]
    assert len(test) == 30
    assert sum(1 for p in test if p % 3 == 0) == 10
    folds = sampling.assign_folds(df).collect()
    sizes = {}
    for r in folds:
        sizes.setdefault((r["label"], r["fold"]), []).append(r["post_id"])
    assert sorted(len(v) for k, v in sizes.items() if k[0] == 1) == [6, 7, 7, 7, 7]
    first = sorted(sizes[(1, 0)])
    assert first == [0, 3, 6, 9, 12, 15, 18]


def test_ordered_positions_with_buckets(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"),
                                  ((F.col("id") * 7919) % 1000).alias("k"))
    small = ordered_positions(df, ["g"], "k", tiebreak=["id"], rows_per_bucket=100, sums=["k"])
    whole = ordered_positions(df, ["g"], "k", tiebreak=["id"], sums=["k"])
    a = sorted((r["id"], r["position"], r["cum_k"]) for r in small.collect())
    b = sorted((r["id"], r["position"], r["cum_k"]) for r in whole.collect())
    assert a == b


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model string, post_id long, label int, prediction int, score double")


def test_auc_and_report(spark):
    pos, neg = [0.9, 0.6, 0.5], [0.6, 0.3, 0.1]
    rows = [("m", i, 1, 1, s) for i, s in enumerate(pos)] + [("m", 10 + i, 0, 0, s) for i, s in enumerate(neg)]
    df = _scores(spark, rows)
    assert round(ev.roc_auc(df).first()["auc"], 6) == 0.833333
    assert abs(ev.roc_auc_binned(df).first()["auc_est"] - 0.833333) < 0.005
    none_one = _scores(spark, [("m", 1, 1, 0, 0.2), ("m", 2, 0, 0, 0.1)])
    rep = {r["class"]: r for r in ev.classification_report(none_one).collect()}
    assert (rep["1"]["precision"], rep["1"]["recall"], rep["1"]["f1"]) == (0.0, 0.0, 0.0)


def test_ensemble_weights_and_vote(spark):
    rows = [("elastic_net", 1, 1, 1, 0.8), ("elastic_net", 2, 0, 1, 0.8), ("elastic_net", 3, 1, 1, 0.8),
            ("elastic_net", 4, 0, 0, 0.8), ("elastic_net", 5, 1, 0, 0.8),
            ("adaboost", 1, 1, 0, 0.3), ("adaboost", 2, 0, 0, 0.3), ("adaboost", 3, 1, 0, 0.3),
            ("adaboost", 4, 0, 1, 0.3), ("adaboost", 5, 1, 1, 0.3)]
    df = _scores(spark, rows)
    w = {r["model"]: r["weight"] for r in ev.ensemble_weights(df).collect()}
    assert pytest.approx(w["elastic_net"]) == 0.6 and pytest.approx(w["adaboost"]) == 0.4
    vote = ev.soft_vote(df, ev.ensemble_weights(df)).where("post_id = 1").first()
    assert pytest.approx(vote["score"]) == 0.6 and vote["prediction"] == 1


def test_roc_curve_drops_collinear_points(spark):
    rows = [("m", i, lab, 0, s) for i, (lab, s) in enumerate(
        [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.5), (0, 0.4)])]
    pts = ev.roc_curve(_scores(spark, rows)).orderBy("point").collect()
    got = [(r["fpr"], r["tpr"]) for r in pts]
    assert got[0] == (0.0, 0.0) and got[-1] == (1.0, 1.0)
    assert (0.0, 0.5) not in got
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(got, got[1:]))


def test_changed_inputs_and_unfinished_tables_are_rebuilt(spark, tmp_path):
    from textsignal.session import work_root
    from textsignal.sources import TableStore
    data = str(tmp_path / "data")
    spark.range(5).write.parquet(f"{data}/post_archive.parquet")
    before = work_root(spark, data)
    assert work_root(spark, data) == before
    spark.range(7).write.mode("overwrite").parquet(f"{data}/post_archive.parquet")
    assert work_root(spark, data) != before

    store = TableStore(spark, str(tmp_path / "store"))
    assert store.get("t", lambda: spark.range(3)).count() == 3
    assert store.get("t", lambda: spark.range(9)).count() == 3
    (tmp_path / "store" / "t" / "_SUCCESS").unlink()
    assert store.get("t", lambda: spark.range(9)).count() == 9


def test_partition_sums_add_up_in_levels(spark, monkeypatch):
    import numpy as np
    from textsignal.operators import distributed
    monkeypatch.setattr(distributed, "MERGE_BYTES", 8)
    got = distributed.partition_sum(spark.range(0, 1000, 1, 70), lambda p: np.array([p["id"].sum(), len(p)]), (2,))
    assert got.tolist() == [499500, 1000]


def test_posting_time_with_a_trailing_newline_is_rejected(spark):
    from textsignal.functions.time import parse_post_timestamp
    rows = spark.createDataFrame([("Tue Jun 16 21:30:00 +0000 2015",), ("Tue Jun 16 21:30:00 +0000 2015\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_post_timestamp(rows["t"])).collect()] == [False, True]


def test_no_task_numbers_a_whole_large_group(spark):
    posts = spark.range(400_000).select("id", F.lit(1).alias("label"), F.col("id").alias("k"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = ordered_positions(posts, ["label"], "k").groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.sum(F.abs(F.col("position") - F.col("k") - 1)).alias("off")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(t["n"] for t in tasks) == 400_000 and all(t["off"] == 0 for t in tasks)
    assert max(t["n"] for t in tasks) < 400_000
