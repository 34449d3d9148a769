"""Whole-run jobs: the exploratory report and the end-to-end study run.

Both write their tables under the run's date (``reports/<name>/run_date=...``)
and return an index of what they wrote. Every step reads or writes a stored
table, so a run that stops part-way resumes from the last finished step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators import evaluation as ev
from textsignal.operators import summaries, vocabulary
from textsignal.plans import ensemble, modeling, study, tuning
from textsignal.plans.study import Study
from textsignal.sources.sinks import try_read, write_report


def _index(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "section string, rows bigint, path string")


def _publish(st: Study, name: str, df: DataFrame, run_date: _dt.date) -> tuple[str, int, str]:
    path = st.store.path(f"reports/{name}")
    write_report(df, path, run_date)
    written = st.spark.read.parquet(path).where(F.col("run_date") == run_date.isoformat())
    return name, written.count(), path


def exploratory_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance, daily and hourly volumes, statistics, histograms and term clouds."""
    st = Study(spark, data_dir)
    today = _dt.date.today()
    hourly = summaries.resample_hourly(st.labelled_posts())
    p = st.params
    clouds = (vocabulary.cloud_weights(st.term_counts(), p.cloud_words, "word")
              .unionByName(vocabulary.cloud_weights(st.noun_counts(), p.cloud_nouns, "noun")))
    sections = {
        "label_balance": summaries.label_balance(st.labelled_posts()),
        "resample_daily": st.daily(),
        "resample_hourly": hourly,
        "hour_of_day_share": summaries.hour_of_day_share(hourly, hours_back=8),
        "summary_stats": summaries.summary_stats(st.measures()),
        "density_histogram": summaries.density_histogram(st.measures()),
        "style_counts_by_label": summaries.style_counts_by_label(st.styled_posts()),
        "term_cloud_weights": clouds,
    }
    return _index(spark, [_publish(st, name, df, today) for name, df in sections.items()])


# The study's classifiers whose test predictions a full run produces.
RUN_MODELS = ("logistic_baseline", "logistic_svd", "elastic_net", "decision_tree",
              "random_forest", "adaboost", "gradient_boosting", "soft_vote")


def signal_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archives and prices to the model comparison, resuming finished steps."""
    st = Study(spark, data_dir)
    today = _dt.date.today()
    written = [("clean_posts", study.ingest_post_archives(spark, data_dir).count(),
                st.store.path("clean_posts"))]
    written.append(("labelled_posts", st.labelled_posts().count(), st.store.path("labelled_posts")))
    written.append(("vocabulary", st.vocabulary().count(), st.store.path("vocabulary")))
    written.append(("model_input", modeling.assemble_model_input(spark, data_dir).count(),
                    st.store.path("model_input")))
    steps = {
        "logistic_baseline": modeling.logistic_baseline_report,
        "logistic_svd": modeling.logistic_svd_report,
        "decision_tree": tuning.decision_tree_search,
        "random_forest": tuning.random_forest_search,
        "adaboost": tuning.adaboost_search,
        "gradient_boosting": tuning.gradient_boosting_search,
        "elastic_net": tuning.elastic_net_search,
        "soft_vote": ensemble.soft_vote_ensemble,
    }
    for name, job in steps.items():
        if try_read(spark, st.store.path(f"predictions/{name}")) is None:
            job(spark, data_dir)
    preds = None
    for name in RUN_MODELS:
        part = spark.read.parquet(st.store.path(f"predictions/{name}"))
        preds = part if preds is None else preds.unionByName(part)
    written.append(_publish(st, "model_comparison", ev.model_comparison(preds), today))
    written.append(_publish(st, "model_metrics", ev.metric_rows(preds), today))
    return _index(spark, written)
