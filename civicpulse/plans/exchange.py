"""Batch jobs that move tables between stages: ingest, scoring and exports.

Stages exchange data through folders partitioned by UTC creation date, so a
later job reading a date range prunes the folders it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.functions.location import state_codes
from civicpulse.operators.normalize import normalize_posts, split_valid
from civicpulse.plans.context import Corpus
from civicpulse.schemas import POSTS_SCHEMA
from civicpulse.session import fresh_path
from civicpulse.sources import csv
from civicpulse.sources.daily import read_daily, write_daily
from civicpulse.sources.keyed_store import latest_version, merge_latest, read_folders


def export_posts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write all posts to a new daily CSV folder and return them as read back."""
    target = fresh_path(spark, "posts-csv")
    csv.write_posts_csv(Corpus(spark, folder).posts(), target)
    return csv.read_posts_csv(spark, target, decode=False)


def export_scored_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored posts to a new daily CSV folder and return them as read back."""
    target = fresh_path(spark, "scored-csv")
    csv.write_scored_csv(Corpus(spark, folder).scored(), target)
    return csv.read_scored_csv(spark, target)


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise all raw records into a new daily posts table and return it as read back."""
    return _stored_daily(Corpus(spark, folder).posts(), "posts")


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the posts that concern one contender into a new daily table and return it as read back."""
    return _stored_daily(Corpus(spark, folder).scored(), "scored-posts")


def _stored_daily(df: DataFrame, kind: str) -> DataFrame:
    target = fresh_path(df.sparkSession, kind)
    write_daily(df, target)
    return read_daily(df.sparkSession, target)


def ingest_valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw records that break no rule; return the quarantine table of the others."""
    corpus = Corpus(spark, folder)
    posts, quarantine = fresh_path(spark, "posts"), fresh_path(spark, "quarantine")
    validate_and_ingest(corpus, corpus.raw(), posts, quarantine)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


QUARANTINE_SCHEMA = "tweet_id string, collected_at timestamp, reason string"


def validate_and_ingest(corpus: Corpus, raw: DataFrame, posts_folder: str, quarantine_folder: str) -> None:
    """Write passing records as daily posts, and failing ones with the first rule each breaks.

    Both writes fail rather than overwrite an existing folder.
    """
    passing, quarantined = split_valid(raw)
    quarantined.write.mode("errorifexists").parquet(quarantine_folder)
    write_daily(corpus.posts(raw=passing), posts_folder)


def merge_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw records into a new posts table keyed by post id, and return its current rows."""
    store = fresh_path(spark, "post-store")
    tables = Corpus(spark, folder).tables
    upsert_posts_batch(spark, store, tables.tweet_raw, tables.state_aliases)
    return read_post_store(spark, store)


STORE_SCHEMA = T.StructType([*POSTS_SCHEMA, T.StructField("collected_at", T.TimestampType())])
STORE_BUCKETS = 64


def read_post_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The current rows of an upserted posts table, or None if nothing was merged into it yet."""
    version = latest_version(spark, store)
    return None if version is None else read_folders(spark, store, version.folders, STORE_SCHEMA)


def upsert_posts_batch(spark: SparkSession, store: str, raw_batch: DataFrame, aliases_table: DataFrame,
                       buckets: int = STORE_BUCKETS) -> int:
    """Merge a batch of raw records into the posts table at ``store``; return its version.

    The stored row of a post is replaced only by a record collected later, so
    batches may arrive in any order and a batch loaded twice changes nothing.
    """
    incoming = normalize_posts(raw_batch, state_codes(raw_batch, aliases_table), keep=("collected_at",))
    return merge_latest(incoming.select(*STORE_SCHEMA.names), store, "tweet_id", "collected_at", buckets)
