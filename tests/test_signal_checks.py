"""Lead and lag, backtest, calibration, placebo runs and topics on small rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from textsignal.operators import evaluation, market
from textsignal.operators.calibration import calibration_table
from textsignal.operators.features import PopulationScaler
from textsignal.operators.topics import fit_topics, topic_shares
from textsignal.plans.modeling import logistic, predictions_of

MONDAY = dt.date(2020, 3, 2)


def trading_days(spark, changes):
    rows = [("VLX", MONDAY + dt.timedelta(i + 2 * (i // 5)), c, int(c is not None and c >= 0))
            for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, change double, label int")


def test_shares_are_pooled_until_they_rise(spark):
    rows = [("a", s, label) for s, label in ((0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1))] + [("b", 0.5, 1)]
    got = calibration_table(spark.createDataFrame(rows, "model string, score double, label int")).collect()
    assert sorted(tuple(r) for r in got) == [("a", 0.2, 0.2, 1, 0.2, 0.0), ("a", 0.4, 0.6, 2, 0.5, 0.5),
                                             ("a", 0.8, 0.8, 1, 0.8, 1.0), ("b", 0.5, 0.5, 1, 0.5, 1.0)]


def test_pooling_in_ranges_changes_nothing(spark):
    rng = random.Random(3)
    rows = [("m", s := rng.randrange(300) / 300, int(rng.random() < s ** 2)) for _ in range(3000)]
    scores = spark.createDataFrame(rows, "model string, score double, label int")
    whole, parts = ([tuple(r) for r in calibration_table(scores, n).orderBy("score_from").collect()] for n in (10**6, 7))
    assert [r[:4] + r[5:] for r in whole] == [r[:4] + r[5:] for r in parts] and len(whole) > 5
    assert [r[4] for r in whole] == pytest.approx([r[4] for r in parts])
    assert sum(r[3] for r in whole) == 3000 and all(a[5] < b[5] for a, b in zip(whole, whole[1:]))


def test_calls_earn_the_next_sessions_change(spark):
    days = trading_days(spark, [None, 1.0, -2.0, 3.0, -1.0])
    # New York is five hours behind: 21:00 UTC is the close, and a second later the next session counts.
    posts = spark.createDataFrame(
        [(1, dt.datetime(2020, 2, 20)), (2, dt.datetime(2020, 3, 3, 21)), (3, dt.datetime(2020, 3, 3, 21, 0, 1)),
         (4, dt.datetime(2020, 3, 5, 12)), (4, dt.datetime(2020, 3, 5, 13)), (5, dt.datetime(2020, 3, 6, 12)),
         (6, dt.datetime(2020, 3, 9))], "post_id long, created_at timestamp")
    scores = spark.createDataFrame([("m", i, s) for i, s in ((1, 0.9), (2, 0.7), (3, 0.5), (4, 0.8), (5, 0.9), (7, 1.0))],
                                   "model string, post_id long, score double")
    # Calls: up (+1), up (-2), down (-3), up (-1); the last session has no next one.
    assert [tuple(r) for r in market.backtest(scores, posts, days).collect()] == [("m", 4, 1, -5.0, 1.0, 6.0)]


def test_activity_that_leads_the_market_shows_at_positive_lags(spark):
    rng = random.Random(4)
    counts = [rng.randrange(9) for _ in range(40)]
    days = trading_days(spark, [None, 0.0] + [float(c) for c in counts[:-2]])
    rows = [(r["trade_date"], n * (3 if r["trade_date"].weekday() == 4 else 1))
            for r, n in zip(days.orderBy("trade_date").collect(), counts)]
    activity = spark.createDataFrame([("VLX", day, n, 0, 0, 0, 0) for day, n in rows if n],
                                     ["symbol", "trade_date", *market.ACTIVITY])
    got = {(r["measure"], r["lag"]): r for r in market.lead_lag(activity, days).collect()}
    assert len(got) == 55 and got["posts", 2]["correlation"] == pytest.approx(1)
    assert abs(got["posts", -2]["correlation"]) < 0.6 and got["hashtags", 2]["correlation"] is None


def test_binned_area_is_close_wherever_scores_crowd(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        x = rng.random()
        rows += [("crowded", int(rng.random() < x), x * 1e-5), ("ties", int(rng.random() < x), round(x, 1)),
                 ("few_ups", int(x > 0.5 and i % 300 == 0), x ** 9),
                 ("half_tied", int(rng.random() < x), max(x, 0.5)), ("one_label", 1, x)]
    scores = spark.createDataFrame(rows, "model string, label int, score double")
    exact = {r["model"]: r["auc"] for r in evaluation.roc_auc(scores).collect()}
    binned = {r["model"]: r["auc_est"] for r in evaluation.roc_auc_binned(scores).collect()}
    assert exact.keys() == binned.keys() and exact["one_label"] is binned["one_label"] is None
    assert all(abs(exact[m] - binned[m]) < 0.005 for m in exact if m != "one_label")


def test_topics_part_texts_with_different_words(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, (5 * (i % 2) + np.unique(rng.integers(0, 5, 4))).tolist()) for i in range(400)]
    texts = spark.createDataFrame([(i, g, index, [1.0] * len(index)) for i, g, index in rows],
                                  "post_id long, group int, indices array<int>, values array<double>")
    fitted = fit_topics(texts, 10, 2, 30, 1)
    assert sorted(fitted[:5].sum(axis=0).round()) == [0, 1] and np.allclose(fitted.sum(axis=0), 1)
    main = {(r["label"], int(np.argmax(r["shares"]))) for r in topic_shares(texts, fitted).collect()}
    assert len(main) == 2
