"""Readers for the input tables, each with one fixed schema.

Fixed read schemas keep every yearly archive file on the same columns: a
field a year lacks reads as null instead of changing the table's shape.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OPEN_FILES = 16     # files looked into at the same time to tell their form

# The archive columns the jobs use. Nested fields are read only by the
# profiling job; every other job prunes them at the scan.
POST_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("archive_year", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("is_quote_status", T.BooleanType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ])),
    T.StructField("display_text_range", T.ArrayType(T.IntegerType())),
    T.StructField("withheld_in_countries", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

PRICE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

LOOKUP_SCHEMAS = {
    "contraction_map": "short string, expanded string",
    "stop_terms": "term string",
    "term_lexicon": "term string, tag string",
    "lemma_exceptions": "term string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_post_archive(spark: SparkSession, paths: str | list[str],
                      fmt: str = "parquet") -> DataFrame:
    """Read post archive files: one file, several yearly files or a folder.

    ``fmt`` is ``parquet`` or ``json``. JSON files may hold one array of posts
    or one post per line, side by side (see ``read_json_archives``).
    """
    if fmt == "json":
        return read_json_archives(spark, [paths] if isinstance(paths, str) else paths)
    return spark.read.schema(POST_ARCHIVE_SCHEMA).format(fmt).load(paths)


def read_json_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Posts from JSON exports whose form and fields differ from file to file.

    A file whose first character is ``[`` holds one array of posts; any other
    has one post per line. Both may be compressed. A field that a file lacks
    is null, fields the schema doesn't name are ignored, and a post that isn't valid JSON
    becomes a row of nulls, which ingest sets aside for its missing time.
    Lines are split over many tasks. An array can't be: one task reads it, so
    very large exports belong in several files or in lines.
    """
    arrays, lines = json_files(spark, paths)
    reader = spark.read.schema(POST_ARCHIVE_SCHEMA)
    posts = reader.option("multiLine", False).json(lines) if lines else None
    if arrays:
        whole = reader.option("multiLine", True).json(arrays)
        posts = whole if posts is None else posts.unionByName(whole)
    return spark.createDataFrame([], POST_ARCHIVE_SCHEMA) if posts is None else posts


def json_files(spark: SparkSession, paths: list[str]) -> tuple[list[str], list[str]]:
    """The files below ``paths`` that hold an array, and those that hold lines; empty files are neither."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)
    files = []
    for path in paths:
        folder = hadoop.fs.Path(path)
        found = folder.getFileSystem(conf).listFiles(folder, True)
        while found.hasNext():
            file = found.next().getPath()
            if not file.getName().startswith(("_", ".")):
                files.append(file)

    def first_character(file) -> str:
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        stream = codec.createInputStream(stream) if codec is not None else stream
        try:
            # White space and a byte order mark may come first.
            while (byte := stream.read()) in (9, 10, 13, 32, 0xEF, 0xBB, 0xBF):
                pass
            return chr(byte) if byte >= 0 else ""
        finally:
            stream.close()

    with ThreadPoolExecutor(OPEN_FILES) as pool:
        first = list(pool.map(first_character, files))
    names = [(f.toString(), c) for f, c in zip(files, first)]
    return [n for n, c in names if c == "["], [n for n, c in names if c not in ("[", "")]


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a daily close table ``(symbol, trade_date, close)``."""
    reader = spark.read.schema(PRICE_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a model scores table ``(model, post_id, label, prediction, score)``."""
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the fixed-size language lookup tables."""
    return spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(path)


class InputTables:
    """The input tables of one data folder, read with fixed schemas.

    The archive is the table ``post_archive.parquet`` or, where that is
    missing, the JSON exports in the folder ``post_archive``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def post_archive(self) -> DataFrame:
        table = table_path(self.data_dir, "post_archive")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table)
        if path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return read_post_archive(self.spark, table)
        return read_post_archive(self.spark, f"{self.data_dir.rstrip('/')}/post_archive", "json")

    def price_history(self) -> DataFrame:
        return read_prices(self.spark, table_path(self.data_dir, "price_history"))

    def model_scores(self) -> DataFrame:
        return read_scores(self.spark, table_path(self.data_dir, "model_scores"))

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, table_path(self.data_dir, name), name)
