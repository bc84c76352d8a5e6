"""Readers for the text and CSV inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of the diversity run log (one row per timed run).
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_n", T.LongType()),
    T.StructField("total_executors", T.IntegerType()),
    T.StructField("executors", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("coreset_s", T.DoubleType()),
    T.StructField("final_s", T.DoubleType()),
    T.StructField("centers", T.IntegerType()),
    T.StructField("num_blocks", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or a folder of them: (text, file).

    Files below subfolders count too.  A line ends at a line feed, a carriage
    return, or the two together.  Spark splits large files among tasks.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True) -> DataFrame:
    """CSV read with an explicit schema (no inference pass over the data)."""
    return spark.read.csv(path, header=header, schema=schema, mode="PERMISSIVE")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log from Parquet, or from CSV with a header row."""
    if path.endswith(".csv") or path.rstrip("/").endswith("_csv"):
        return read_csv_table(spark, path, RUN_LOG_SCHEMA, header=True)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])
