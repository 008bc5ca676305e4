"""The daily batch: raw collection files to quarantined records, posts and scored posts.

A run owns a new output folder:

| Folder | Holds |
| --- | --- |
| ``records`` | all records as typed columns, with the first rule that each breaks |
| ``quarantine`` | the records that break a rule, by collection date |
| ``posts`` | the other records as posts, by UTC creation date |
| ``scored`` | the posts that concern one contender, scored, by UTC creation date |

CSV files with multi-line fields cannot be split, so they are parsed only once; all later
steps read the columns that they need from ``records`` or ``posts``. The folder itself lists
the collection files that went in. A run that stops halfway leaves its folder behind, and
the next one takes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.location import state_codes
from civicpulse.functions.subject import load_contenders
from civicpulse.operators.normalize import normalize_posts, validation_reason
from civicpulse.operators.sentiment import enrich_sentiment
from civicpulse.sources.csv import COLLECTION_COLUMN, read_collection
from civicpulse.sources.daily import read_daily, write_daily
from civicpulse.sources.staging import by_folder
from civicpulse.sources.tables import TableSet

OUTPUTS = ("records", "quarantined", "posts", "scored")


def load_collection(spark: SparkSession, files: str, tables: TableSet, output: str) -> None:
    """Load the daily CSV folders under ``files`` into the new folder ``output``.

    Fails before it writes anything if ``output`` exists. ``tables`` has the state aliases,
    contenders and tone lexicon. Repeated records are kept. Scored posts keep their hashtags, so
    that every opinion report can read them.
    """
    collection = read_collection(spark, files)
    sources = spark.createDataFrame([(path,) for path in sorted(collection.inputFiles())], "file string")
    sources.coalesce(1).write.mode("errorifexists").text(output)

    collection.withColumn("reason", validation_reason()).write.parquet(f"{output}/records")
    records = spark.read.parquet(f"{output}/records")
    by_folder(records.where("reason IS NOT NULL"), COLLECTION_COLUMN).write.partitionBy(COLLECTION_COLUMN).parquet(f"{output}/quarantine")

    passing = records.where("reason IS NULL")
    write_daily(normalize_posts(passing, state_codes(passing, tables.state_aliases), keep=(COLLECTION_COLUMN,)), f"{output}/posts")
    posts = read_daily(spark, f"{output}/posts")
    scored = enrich_sentiment(posts, load_contenders(tables.contenders), tables.tone_lexicon, keep=("hashtags", COLLECTION_COLUMN))
    write_daily(scored, f"{output}/scored")


def collection_report(spark: SparkSession, output: str) -> DataFrame:
    """Per collection date, how many records a run read and how many rows went to each output."""
    records = spark.read.parquet(f"{output}/records")
    quarantined = spark.read.schema(records.schema).parquet(f"{output}/quarantine")
    stored = (records, quarantined, read_daily(spark, f"{output}/posts"), read_daily(spark, f"{output}/scored"))
    counts = [df.groupBy(COLLECTION_COLUMN).agg(F.count("*").alias("rows")).withColumn("output", F.lit(name)) for name, df in zip(OUTPUTS, stored)]
    together = counts[0].union(counts[1]).union(counts[2]).union(counts[3])
    found = [F.coalesce(F.sum(F.when(F.col("output") == name, F.col("rows"))), F.lit(0)).alias(name) for name in OUTPUTS]
    return together.groupBy(COLLECTION_COLUMN).agg(*found)


def run_collection(spark: SparkSession, files: str, tables: TableSet, output: str) -> DataFrame:
    """``load_collection``, then its ``collection_report``."""
    load_collection(spark, files, tables, output)
    return collection_report(spark, output)


def ingest_collection(spark: SparkSession, files: str, tables: TableSet, output: str) -> DataFrame:
    """All records of the daily CSV folders as posts, unchecked, in the new daily table ``output``."""
    records = read_collection(spark, files)
    write_daily(normalize_posts(records, state_codes(records, tables.state_aliases)), output)
    return read_daily(spark, output)
