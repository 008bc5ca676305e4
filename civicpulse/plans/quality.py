"""Checks and repairs of the raw collection: validation, repeats, lateness, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import approx, normalize, quality
from civicpulse.plans.common_sql import POSTS_CTE, UTC_DAY_SQL, WITH_POSTS
from civicpulse.plans.context import Corpus
from civicpulse.schemas import POST_COLUMNS


def validate_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw records with the first rule each breaks."""
    _, quarantined = normalize.split_valid(Corpus(spark, folder).raw())
    return quarantined


def duplicate_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_tweets(Corpus(spark, folder).raw())


DUPLICATE_TWEETS_SQL = """
SELECT tweet_id, count(*) AS records, count(DISTINCT collected_at) AS collections
FROM tweet_raw GROUP BY tweet_id HAVING count(*) >= 2"""


def late_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_post_counts(Corpus(spark, folder).raw())


LATE_POST_COUNTS_SQL = """
SELECT CAST(floor((epoch_us(collected_at) - epoch_us(created_at)) / 86400000000.0) AS INTEGER) AS late_days,
       count(*) AS count
FROM tweet_raw WHERE created_at IS NOT NULL GROUP BY 1"""


def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return quality.resolve_locations(c.raw(), c.codes())


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every post: its latest collection, normalised."""
    posts = Corpus(spark, folder).posts(keep=("collected_at",))
    return normalize.latest_records(posts.select(*POST_COLUMNS, "collected_at"))


UPSERT_POSTS_SQL = "WITH " + POSTS_CTE + """
SELECT tweet_id, text, user_id, user_name, in_reply_to_screen_name, created_at, hashtags, retweet_count,
       favorite_count, source, retweeted, lang, location, rt_from, mentions, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) AS rn FROM posts_all)
WHERE rn = 1"""


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return quality.keep_by_key(Corpus(spark, folder).posts(), fraction, seed)


def approx_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_hashtags(Corpus(spark, folder).records())


def approx_distinct_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users_by_day(Corpus(spark, folder).records())


def approx_top_hashtags(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_hashtags(Corpus(spark, folder).records(), share)


# Exact counterparts of the estimates, used to check the error bounds.
EXACT_DISTINCT_USERS_BY_DAY_SQL = WITH_POSTS + f"""
SELECT {UTC_DAY_SQL} AS day, count(DISTINCT user_id) AS users FROM posts
WHERE created_at IS NOT NULL GROUP BY 1"""
