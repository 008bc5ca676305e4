"""Reports over the contender accounts' own timelines, one query for all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import timeline
from civicpulse.operators.activity import DEFAULT_K
from civicpulse.plans.common_sql import UTC_DAY_SQL, UTC_HOUR_SQL, WITH_TIMELINES
from civicpulse.plans.context import Corpus

K = DEFAULT_K


def load_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).timelines()


LOAD_TIMELINES_SQL = WITH_TIMELINES + "SELECT * FROM timelines"


def account_posts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return timeline.account_posts(Corpus(spark, folder).timelines(), k)


def account_post_count(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return timeline.account_post_count(c.timelines(), c.contenders)


ACCOUNT_POST_COUNT_SQL = WITH_TIMELINES + """
SELECT c.label AS account, count(t.account) AS count
FROM contenders c LEFT JOIN timelines t ON t.account = c.label GROUP BY c.label"""


def account_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return timeline.account_distinct_hashtags(c.timelines(), c.contenders)


ACCOUNT_DISTINCT_HASHTAGS_SQL = WITH_TIMELINES + """
, tags AS (SELECT account, unnest(hashtags) AS hashtag FROM timelines)
SELECT c.label AS account, count(DISTINCT t.hashtag) AS distinct_hashtags
FROM contenders c LEFT JOIN tags t ON t.account = c.label GROUP BY c.label"""


def account_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_daily_counts(Corpus(spark, folder).timelines())


ACCOUNT_DAILY_COUNTS_SQL = WITH_TIMELINES + f"""
SELECT account, {UTC_DAY_SQL} AS day, count(*) AS count FROM timelines
WHERE created_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def account_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_hourly_counts(Corpus(spark, folder).timelines())


ACCOUNT_HOURLY_COUNTS_SQL = WITH_TIMELINES + f"""
SELECT account, {UTC_HOUR_SQL} AS hour, count(*) AS count FROM timelines
WHERE created_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def account_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_hashtags(Corpus(spark, folder).timelines())


ACCOUNT_HASHTAGS_SQL = WITH_TIMELINES + """
SELECT account, hashtag, count(*) AS count FROM (SELECT account, unnest(hashtags) AS hashtag FROM timelines)
WHERE hashtag IS NOT NULL GROUP BY 1, 2 ORDER BY account, count DESC, hashtag"""


def account_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_mentions(Corpus(spark, folder).timelines())


ACCOUNT_MENTIONS_SQL = WITH_TIMELINES + """
SELECT account, mention, count(*) AS count FROM (SELECT account, unnest(mentions) AS mention FROM timelines)
WHERE mention IS NOT NULL GROUP BY 1, 2 ORDER BY account, count DESC, mention"""


def account_top_posts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return timeline.account_top_posts(Corpus(spark, folder).timelines(), k)


def account_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_peak_day(Corpus(spark, folder).timelines())


ACCOUNT_PEAK_DAY_SQL = WITH_TIMELINES + f"""
SELECT account, day, count FROM (
  SELECT account, day, count, row_number() OVER (PARTITION BY account ORDER BY count DESC, day) AS rn
  FROM (SELECT account, {UTC_DAY_SQL} AS day, count(*) AS count FROM timelines
        WHERE created_at IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1"""


def account_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.account_daily_average(Corpus(spark, folder).timelines())


ACCOUNT_DAILY_AVERAGE_SQL = WITH_TIMELINES + f"""
SELECT account, CAST(avg(count) AS DOUBLE) AS daily_average FROM (
  SELECT account, {UTC_DAY_SQL} AS day, count(*) AS count FROM timelines
  WHERE created_at IS NOT NULL GROUP BY 1, 2) GROUP BY account"""


def account_reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """How many replies, from how many users, each post of each contender received."""
    c = Corpus(spark, folder)
    return timeline.reply_threads(c.timelines(), c.records(), c.tables.reply_links, c.contenders)


ACCOUNT_REPLY_THREADS_SQL = WITH_TIMELINES + """
, replies AS (
  SELECT c.label AS account, r.tweet_id AS reply, r.user_id_str AS user_id, l.in_reply_to_status_id AS answered
  FROM tweet_raw r JOIN contenders c ON c.handle = r.in_reply_to_screen_name
  LEFT JOIN reply_links l ON CAST(l.tweet_id AS VARCHAR) = r.tweet_id
  WHERE r.tweet_id IS NOT NULL),
threads AS (
  SELECT account, CAST(answered AS VARCHAR) AS tweet_id, count(DISTINCT reply) AS replies,
         count(DISTINCT user_id) AS repliers FROM replies GROUP BY 1, 2)
SELECT * FROM threads
UNION ALL
SELECT DISTINCT account, tweet_id, 0, 0 FROM timelines t
WHERE NOT EXISTS (SELECT 1 FROM threads h WHERE h.account = t.account AND h.tweet_id = t.tweet_id)"""
