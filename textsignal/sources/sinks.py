"""Table sinks and the store of derived tables.

Every job output is written with ``mode("overwrite")`` so that a rerun
replaces a table instead of appending to it twice. Reading the written
table back also cuts the lineage of long pipelines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing what the path held."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str, run_date: _dt.date | None = None) -> None:
    """Write a report table under its run date.

    Only the partition of that date is replaced, so reports of earlier runs
    stay readable side by side.
    """
    run_date = run_date or _dt.date.today()
    (df.withColumn("run_date", F.lit(run_date.isoformat()))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_date")
       .parquet(path))


def try_read(spark: SparkSession, path: str, marked: bool = True) -> DataFrame | None:
    """Read a Parquet table, or return None when it was never written to its end.

    Folders that gather several tables have no completion marker of their own;
    read these with ``marked`` false.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if marked and not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class TableStore:
    """Derived tables of one run, written once and then reused.

    ``get(name, build)`` returns the stored table when a finished write
    exists; otherwise it builds the DataFrame, writes it and reads it back.
    Later jobs (vocabulary, models, reports) thus reuse the exact split,
    vocabulary and features an earlier job stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def get(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        stored = try_read(self.spark, path)
        if stored is not None:
            return stored
        write_table(build(), path, partition_by)
        return self.spark.read.parquet(path)

    def put(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        write_table(df, path, partition_by)
        return self.spark.read.parquet(path)
