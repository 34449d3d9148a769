"""The signal study as a chain of stored tables.

``Study`` reads one input folder and derives the study's tables in order:
clean posts, labelled posts, split, clean tokens, vocabulary, folds. Each
is written once under the work folder (see ``session.work_root``) and read
back, which cuts lineage and lets later jobs reuse exactly what an earlier
job produced. The functions at the bottom are the study's jobs, each
taking ``(spark, data_dir)`` and returning its result table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators import evaluation as ev
from textsignal.operators import ingest, labels, losses, sampling, summaries, vocabulary
from textsignal.operators.distributed import dealt
from textsignal.operators.textclean import Lookups, add_clean_tokens
from textsignal.session import ship_package, work_root
from textsignal.sources.sinks import TableStore, write_report
from textsignal.sources.tables import InputTables


TEXT_TASK_ROWS = 100_000    # posts whose text one task cleans


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one study run."""

    symbol: str = "VLX"
    shift_hours: int = 3
    start: _dt.datetime | None = _dt.datetime(2015, 6, 16)
    direction: str = "backward"
    test_share: float = 0.3
    seed: int = 42
    vocabulary_size: int = 2500
    n_folds: int = 5
    top_k: int = 50
    cloud_words: int = 1000
    cloud_nouns: int = 2000
    extra: dict = field(default_factory=dict)

    def key(self) -> str:
        return (f"{self.symbol}-s{self.shift_hours}-{self.start:%Y%m%d}-{self.direction}"
                f"-t{self.test_share}-seed{self.seed}-v{self.vocabulary_size}-f{self.n_folds}")


class Study:
    """Tables of one study run over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, params: StudyParams | None = None,
                 work_dir: str | None = None):
        # Day boundaries and hour buckets below are UTC wall-clock values.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ship_package(spark)
        self.spark = spark
        self.params = params or StudyParams()
        self.inputs = InputTables(spark, data_dir)
        root = work_dir or work_root(spark, data_dir)
        self.store = TableStore(spark, f"{root}/{self.params.key()}")
        self._lookups: Lookups | None = None

    # ---- ingest -------------------------------------------------------
    def parsed_archive(self) -> DataFrame:
        return ingest.parse_archive(self.inputs.post_archive())

    def clean_posts(self) -> DataFrame:
        """Deduplicated posts with parsed times (stored)."""
        def build():
            return ingest.dedupe_posts(self.parsed_archive())
        return self.store.get("clean_posts", build)

    def quarantine(self) -> DataFrame:
        """Archive rows set aside because their posting time does not parse (stored)."""
        return self.store.get("quarantine", lambda: ingest.quarantined_rows(self.parsed_archive()))

    # ---- prices and labels --------------------------------------------
    def day_labels(self) -> DataFrame:
        return labels.label_trading_days(self.inputs.price_history())

    def labelled_posts(self) -> DataFrame:
        """Kept posts with their label under the study's symbol (stored)."""
        p = self.params

        def build():
            days = self.day_labels().where(F.col("symbol") == p.symbol)
            return labels.label_posts(labels.kept_posts(self.clean_posts()), days,
                                      shift=p.shift_hours, start=p.start, direction=p.direction)
        return self.store.get("labelled_posts", build)

    def styled_posts(self) -> DataFrame:
        return summaries.add_style_counts(self.labelled_posts())

    # ---- split, tokens, vocabulary ------------------------------------
    def split(self) -> DataFrame:
        """Labelled posts with their train/test assignment (stored).

        The split keeps every labelled column, so later steps (tokens,
        folds, features) derive from these rows without joining back.
        """
        p = self.params
        return self.store.get("split", lambda: sampling.stratified_split(
            self.labelled_posts(), p.test_share, p.seed))

    def lookups(self) -> Lookups:
        if self._lookups is None:
            self._lookups = Lookups.from_tables(
                self.inputs.lookup("contraction_map"), self.inputs.lookup("stop_terms"),
                self.inputs.lookup("term_lexicon"), self.inputs.lookup("lemma_exceptions"))
        return self._lookups

    def post_tokens(self) -> DataFrame:
        """Split posts with their clean tokens (stored)."""
        def build():
            posts = self.split()
            return add_clean_tokens(dealt(posts, posts.count(), most=TEXT_TASK_ROWS), self.lookups())
        return self.store.get("post_tokens", build)

    def train_tokens(self) -> DataFrame:
        """Token rows of training posts: post_id, label, pos, term."""
        train = self.post_tokens().where(F.col("split") == "train")
        return vocabulary.token_rows(train, keep=("post_id", "label"))

    def term_counts(self) -> DataFrame:
        return self.store.get("term_frequency", lambda: vocabulary.term_frequency(self.train_tokens()))

    def noun_tokens(self) -> DataFrame:
        nouns = self.inputs.lookup("term_lexicon").where(F.col("tag") == "NN")
        return vocabulary.noun_rows(self.train_tokens(), nouns)

    def noun_counts(self) -> DataFrame:
        return vocabulary.term_frequency(self.noun_tokens())

    def vocabulary(self) -> DataFrame:
        """The training vocabulary (stored for scoring later posts)."""
        return self.store.get("vocabulary", lambda: vocabulary.build_vocabulary(
            self.term_counts(), self.params.vocabulary_size))

    def folds(self) -> DataFrame:
        """Training posts with their cross-validation fold (stored)."""
        def build():
            train = self.split().where(F.col("split") == "train")
            return sampling.assign_folds(train, self.params.n_folds)
        return self.store.get("folds", build)

    # ---- summaries ----------------------------------------------------
    def daily(self) -> DataFrame:
        return summaries.resample_daily(self.labelled_posts())

    def measures(self) -> DataFrame:
        return summaries.measure_values(self.daily(), self.styled_posts())


# ---------------------------------------------------------------------------
# Jobs: each takes (spark, data_dir) and returns its result table.
# ---------------------------------------------------------------------------

def ingest_post_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated post table; unparseable rows go to quarantine."""
    study = Study(spark, data_dir)
    study.quarantine()
    return study.clean_posts().select(*ingest.CLEAN_POST_COLUMNS)


def ingest_price_history(spark: SparkSession, data_dir: str, symbol: str = "VLX") -> DataFrame:
    """One symbol's clean closes stamped at New York midnight (stored)."""
    study = Study(spark, data_dir)
    return study.store.get(f"price_series_{symbol}", lambda: labels.price_series(
        study.inputs.price_history(), symbol)).select("symbol", "trade_date", "close", "day_start")


def label_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction label of every symbol's trading days."""
    study = Study(spark, data_dir)
    return study.day_labels().select("symbol", "trade_date", "close", "change", "label")


def label_posts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept posts with the label of their governing VLX trading day."""
    return Study(spark, data_dir).labelled_posts().select(
        "post_id", "account_id", "created_at", "shifted_at", "text", "label_date", "label")


def post_labels_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept post labelled against each symbol's direction."""
    study = Study(spark, data_dir)
    p = study.params
    out = labels.label_posts(labels.kept_posts(study.clean_posts()), study.day_labels(),
                             shift=p.shift_hours, start=p.start, direction=p.direction,
                             by_symbol=True)
    return out.select("post_id", "symbol", "label_date", "label")


def archive_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived row by export year: labelled, or lost at which step."""
    study = Study(spark, data_dir)
    p = study.params
    return losses.archive_losses(study.parsed_archive(), study.day_labels().where(F.col("symbol") == p.symbol),
                                 shift=p.shift_hours, start=p.start)


def daily_direction_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's up or down call per trading day, next to the day's true direction."""
    study = Study(spark, data_dir)
    return ev.daily_calls(study.inputs.model_scores(), study.labelled_posts())


def duplicate_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of archive rows that deduplication collapses."""
    return ingest.duplicate_groups(Study(spark, data_dir).parsed_archive())


def account_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's clean posts per UTC day with first and last times."""
    return ingest.account_daily_activity(Study(spark, data_dir).clean_posts())


def approx_distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and estimated distinct accounts per UTC day."""
    return ingest.approx_distinct_accounts_daily(Study(spark, data_dir).clean_posts())


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of each raw archive column."""
    return ingest.profile_columns(Study(spark, data_dir).inputs.post_archive())


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five style counts of every labelled post."""
    return Study(spark, data_dir).styled_posts().select(
        "post_id", "label", *summaries.STYLE_NAMES)


def style_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and summed style counts per direction label."""
    return summaries.style_counts_by_label(Study(spark, data_dir).styled_posts())


def daily_activity_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelling trading day: direction, posts and summed style counts."""
    return summaries.daily_activity_by_direction(Study(spark, data_dir).styled_posts())


def engagement_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost and like counts of posts on up and down days."""
    return summaries.engagement_by_direction(Study(spark, data_dir).labelled_posts())


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts per direction class."""
    return summaries.label_balance(Study(spark, data_dir).labelled_posts())


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts per day of shifted time, empty days included."""
    return Study(spark, data_dir).daily()


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts per hour of shifted time, empty hours included."""
    return summaries.resample_hourly(Study(spark, data_dir).labelled_posts())


def hour_of_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled posts by hour of day on a fixed UTC-5 clock."""
    hourly = summaries.resample_hourly(Study(spark, data_dir).labelled_posts())
    return summaries.hour_of_day_share(hourly, hours_back=8)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and maximum of daily volume and four style counts."""
    return summaries.summary_stats(Study(spark, data_dir).measures())


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, approximate median and maximum in one bounded-memory pass."""
    return summaries.approx_summary_stats(Study(spark, data_dir).measures())


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width density histograms of daily volume and four style counts."""
    return summaries.density_histogram(Study(spark, data_dir).measures())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 train/test split keeping label shares (stored)."""
    return Study(spark, data_dir).split().select("post_id", "label", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified, time-ordered folds of the training posts (stored)."""
    return Study(spark, data_dir).folds().select("post_id", "label", "fold")


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean token list of every labelled post."""
    return Study(spark, data_dir).post_tokens().select("post_id", "label", "split", "tokens")


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every clean training token."""
    return Study(spark, data_dir).term_counts().select("term", "n")


def term_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every training term per direction label."""
    return vocabulary.term_frequency_by_label(Study(spark, data_dir).train_tokens())


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent training terms, numbered (stored)."""
    return Study(spark, data_dir).vocabulary().select("idx", "term", "n")


def extract_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun occurrences among training posts' clean tokens."""
    return Study(spark, data_dir).noun_tokens().select("post_id", F.col("pos").cast("int"), "term")


def noun_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every noun among training tokens."""
    return Study(spark, data_dir).noun_counts()


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words and nouns of the training posts, ranked."""
    study = Study(spark, data_dir)
    k = study.params.top_k
    words = vocabulary.top_by_count(study.term_counts(), k).select(
        F.lit("word").alias("kind"), "rank", "term", "n")
    nouns = vocabulary.top_by_count(study.noun_counts(), k).select(
        F.lit("noun").alias("kind"), "rank", "term", "n")
    return words.unionByName(nouns)


def term_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and noun cloud weights: top terms scaled by the largest count."""
    study = Study(spark, data_dir)
    p = study.params
    return (vocabulary.cloud_weights(study.term_counts(), p.cloud_words, "word")
            .unionByName(vocabulary.cloud_weights(study.noun_counts(), p.cloud_nouns, "noun")))


def bag_of_words_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts of every post, as sparse long rows."""
    study = Study(spark, data_dir)
    tokens = vocabulary.token_rows(study.post_tokens())
    return vocabulary.bag_of_words(tokens, study.vocabulary()).select("post_id", "idx", "term", "n")


def approx_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent training terms with bounded-error counts, in bounded memory."""
    return vocabulary.approx_term_frequency(Study(spark, data_dir).train_tokens())


# ---- evaluation of a given predictions table -------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).model_scores()


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model."""
    return ev.accuracy_by_model(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per model."""
    return ev.confusion_matrix(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages, per model."""
    return ev.classification_report(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model."""
    return ev.roc_curve(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model."""
    return ev.roc_auc(_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from score histograms."""
    return ev.roc_auc_binned(_scores(spark, data_dir))


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy-proportional soft-vote weights of the five tuned models."""
    return ev.ensemble_weights(_scores(spark, data_dir))


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy-weighted soft vote of five models' given scores."""
    scores = _scores(spark, data_dir)
    members = scores.where(F.col("model").isin(list(ev.ENSEMBLE_MEMBERS)))
    return ev.soft_vote(members, ev.ensemble_weights(scores))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifiers' held-out quality side by side (written under the run date)."""
    study = Study(spark, data_dir)
    report = ev.model_comparison(_scores(spark, data_dir))
    write_report(report, study.store.path("reports/model_comparison"))
    return report
