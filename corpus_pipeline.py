"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept. ``run`` applies them in order and writes each result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.decontamination import find_benchmark_passages
from textsignal.llm.language import UNKNOWN, identify_language, learn_profiles
from textsignal.llm.line_dedup import drop_repeated_lines, is_blank
from textsignal.llm.packing import pack_sequences, tokenizer_file
from textsignal.llm.shared import stored
from textsignal.llm.similar_documents import group_similar
from textsignal.sources.tables import table_path

LEAST_SCORE = 0.2   # below, a text's n-grams fit no known language


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that fit none of the corpus's languages."""
    found = identify_language(docs, learn_profiles(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE))
    return without(docs, rejected)


def drop_repeated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that earlier documents hold, and documents of which nothing is left."""
    left = drop_repeated_lines(docs)
    return (left.where((F.col("n_lines_removed") == 0) | ~is_blank(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, group_similar(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack_sequences(docs, tokenizer_file())


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected ones."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
