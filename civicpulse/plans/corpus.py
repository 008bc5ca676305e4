"""Corpus reports over every collected record of a folder of tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame. Beside each function, a ``*_SQL`` constant states the
same report in SQL over the input tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import activity, topics
from civicpulse.operators.normalize import latest_records, normalize_records
from civicpulse.operators.sentiment import filter_language
from civicpulse.plans.common_sql import UTC_DAY_SQL, UTC_HOUR_SQL, WITH_POSTS
from civicpulse.plans.context import Corpus

K = activity.DEFAULT_K


def ingest_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised posts, one per raw record."""
    return Corpus(spark, folder).posts()


INGEST_RAW_POSTS_SQL = WITH_POSTS + "SELECT * FROM posts"


def device_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.device_counts(Corpus(spark, folder).records())


DEVICE_COUNTS_SQL = WITH_POSTS + """
SELECT source, count(*) AS count FROM posts
WHERE source IN ('Twitter for iPhone', 'Twitter for iPad', 'Twitter for Android', 'Twitter Web App')
GROUP BY source"""


def post_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.post_count(Corpus(spark, folder).records())


POST_COUNT_SQL = "SELECT count(*) AS posts FROM tweet_raw"


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_counts(Corpus(spark, folder).records())


DAILY_COUNTS_SQL = WITH_POSTS + f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS count FROM posts
WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_counts(Corpus(spark, folder).records())


HOURLY_COUNTS_SQL = WITH_POSTS + f"""
SELECT {UTC_HOUR_SQL} AS hour, count(*) AS count FROM posts
WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.language_counts(Corpus(spark, folder).records())


LANGUAGE_COUNTS_SQL = WITH_POSTS + "SELECT lang, count(*) AS count FROM posts GROUP BY lang"


def daily_average(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_average(Corpus(spark, folder).records())


DAILY_AVERAGE_SQL = WITH_POSTS + f"""
SELECT CAST(avg(count) AS DOUBLE) AS daily_average FROM (
  SELECT {UTC_DAY_SQL} AS day, count(*) AS count FROM posts WHERE created_at IS NOT NULL GROUP BY 1)"""


def state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.state_counts(Corpus(spark, folder).posts())


STATE_COUNTS_SQL = WITH_POSTS + """
SELECT location, count(*) AS count FROM posts WHERE location IS NOT NULL GROUP BY location"""


def peak_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_day(Corpus(spark, folder).records())


PEAK_DAY_SQL = WITH_POSTS + f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS count FROM posts WHERE created_at IS NOT NULL
GROUP BY 1 ORDER BY count DESC, day ASC LIMIT 1"""


def top_posts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    corpus = Corpus(spark, folder)
    # Rank the raw records first, so that only k of them are normalised.
    leaders = activity.top_posts(activity.rankable(corpus.raw()), k)
    return activity.top_posts(corpus.posts(raw=leaders), k)


TOP_POSTS_SQL = WITH_POSTS + """
SELECT * FROM posts WHERE retweeted = false
ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC LIMIT 10"""


def top_posts_by_day(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    corpus = Corpus(spark, folder)
    leaders = activity.leading_posts_by_day(activity.rankable(corpus.raw()), k)
    return activity.top_posts_by_day(corpus.records(leaders), k)


TOP_POSTS_BY_DAY_SQL = WITH_POSTS + f"""
SELECT day, tweet_id, text, hashtags, retweet_count, favorite_count, user_name FROM (
  SELECT {UTC_DAY_SQL} AS day, *,
         row_number() OVER (PARTITION BY {UTC_DAY_SQL}
                            ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC) AS rn
  FROM posts WHERE retweeted = false AND created_at IS NOT NULL)
WHERE rn <= 10 ORDER BY day, retweet_count DESC NULLS LAST, tweet_id"""


def top_hashtags(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_hashtags(Corpus(spark, folder).records(), k)


TOP_HASHTAGS_SQL = WITH_POSTS + """
SELECT hashtag, count(*) AS count FROM (SELECT unnest(hashtags) AS hashtag FROM posts)
WHERE hashtag IS NOT NULL GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 10"""


def top_hashtags_by_day(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_hashtags_by_day(Corpus(spark, folder).records(), k)


TOP_HASHTAGS_BY_DAY_SQL = WITH_POSTS + f"""
SELECT day, hashtag, count FROM (
  SELECT day, hashtag, count(*) AS count,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, hashtag) AS rn
  FROM (SELECT {UTC_DAY_SQL} AS day, unnest(hashtags) AS hashtag FROM posts WHERE created_at IS NOT NULL)
  WHERE hashtag IS NOT NULL GROUP BY day, hashtag)
WHERE rn <= 10 ORDER BY day, count DESC, hashtag"""


def top_mentions(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_mentions(Corpus(spark, folder).records(), k)


TOP_MENTIONS_SQL = WITH_POSTS + """
SELECT mention, count(*) AS count FROM (SELECT unnest(mentions) AS mention FROM posts)
WHERE mention IS NOT NULL GROUP BY mention ORDER BY count DESC, mention LIMIT 10"""


def top_mentions_by_day(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_mentions_by_day(Corpus(spark, folder).records(), k)


TOP_MENTIONS_BY_DAY_SQL = WITH_POSTS + f"""
SELECT day, mention, count FROM (
  SELECT day, mention, count(*) AS count,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, mention) AS rn
  FROM (SELECT {UTC_DAY_SQL} AS day, unnest(mentions) AS mention FROM posts WHERE created_at IS NOT NULL)
  WHERE mention IS NOT NULL GROUP BY day, mention)
WHERE rn <= 10 ORDER BY day, count DESC, mention"""


def distinct_hashtag_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_hashtag_count(Corpus(spark, folder).records())


DISTINCT_HASHTAG_COUNT_SQL = WITH_POSTS + """
SELECT count(DISTINCT hashtag) AS distinct_hashtags FROM (SELECT unnest(hashtags) AS hashtag FROM posts)"""


def top_retweeted_authors(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_retweeted_authors(Corpus(spark, folder).records(), k)


TOP_RETWEETED_AUTHORS_SQL = WITH_POSTS + """
SELECT rt_from, count(*) AS count FROM posts WHERE rt_from IS NOT NULL
GROUP BY rt_from ORDER BY count DESC, rt_from LIMIT 10"""


def top_reply_targets(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return activity.top_reply_targets(Corpus(spark, folder).records(), k)


TOP_REPLY_TARGETS_SQL = WITH_POSTS + """
SELECT in_reply_to_screen_name, count(*) AS count FROM posts WHERE in_reply_to_screen_name IS NOT NULL
GROUP BY 1 ORDER BY count DESC, 1 LIMIT 10"""


def renamed_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.renamed_users(Corpus(spark, folder).records())


RENAMED_USERS_SQL = WITH_POSTS + """
SELECT user_id, list_sort(list(DISTINCT user_name)) AS names, count(DISTINCT user_name) AS name_count
FROM posts WHERE user_id IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT user_name) >= 2"""


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_directory(Corpus(spark, folder).records())


USER_DIRECTORY_SQL = WITH_POSTS + "SELECT DISTINCT user_id, user_name FROM posts"


def post_topics(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Up to ``k`` main topics of the English posts, with their share on each day."""
    posts = filter_language(normalize_records(Corpus(spark, folder).raw(), keep=("collected_at",)))
    return topics.post_topics(latest_records(posts.select("tweet_id", "text", "created_at", "collected_at")), k)
