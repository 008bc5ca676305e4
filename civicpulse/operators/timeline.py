"""Contender account timelines and the per-account reports over them.

Each report is written once over a timeline table with an ``account`` column,
so one query answers for every contender at once and shares its code with the
corpus reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.json import decode_string_array
from civicpulse.functions.subject import Contender
from civicpulse.functions.text import empty_array_to_null
from civicpulse.operators.activity import (
    DEFAULT_K,
    retweet_order,
    check_k,
    top_k_per_group,
    value_counts,
    with_day,
    with_hour,
)
from civicpulse.schemas import POST_COLUMNS


def account_of(handle: str, contenders: list[Contender]) -> Column:
    """Label of the contender whose handle the column holds, else NULL."""
    return F.coalesce(*[F.when(F.col(handle) == F.lit(c.handle), F.lit(c.label)) for c in contenders])


def load_timelines(stored: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Rows of contender handles (exact match), labelled with ``account``, arrays decoded."""
    labelled = stored.withColumn("account", account_of("user_name", contenders))
    decoded = labelled.where(F.col("account").isNotNull()).withColumns({
        "hashtags": empty_array_to_null(decode_string_array("hashtags")),
        "mentions": empty_array_to_null(decode_string_array("mentions")),
    })
    return decoded.select("account", *POST_COLUMNS)


def accounts_frame(timelines: DataFrame, contenders: list[Contender]) -> DataFrame:
    """One row per contender label, as a small local relation."""
    spark = timelines.sparkSession
    return spark.createDataFrame([(c.label,) for c in contenders], "account string")


def account_posts(timelines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_per_group(timelines, ["account"], k, F.asc("tweet_id"))


def account_post_count(timelines: DataFrame, contenders: list[Contender]) -> DataFrame:
    counts = timelines.groupBy("account").count()
    return accounts_frame(timelines, contenders).join(counts, "account", "left").select(
        "account", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def account_distinct_hashtags(timelines: DataFrame, contenders: list[Contender]) -> DataFrame:
    tags = timelines.select("account", F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    counts = tags.groupBy("account").agg(F.count_distinct("hashtag").alias("distinct_hashtags"))
    return accounts_frame(timelines, contenders).join(counts, "account", "left").select(
        "account", F.coalesce("distinct_hashtags", F.lit(0)).cast("long").alias("distinct_hashtags")
    )


def account_daily_counts(timelines: DataFrame) -> DataFrame:
    return with_day(timelines).groupBy("account", "day").count().orderBy("account", "day")


def account_hourly_counts(timelines: DataFrame) -> DataFrame:
    return with_hour(timelines).groupBy("account", "hour").count().orderBy("account", "hour")


def account_hashtags(timelines: DataFrame) -> DataFrame:
    return value_counts(timelines, "hashtags", "hashtag", "account").select(
        "account", "hashtag", "count"
    ).orderBy(F.desc("count"), "hashtag", "account")


def account_mentions(timelines: DataFrame) -> DataFrame:
    return value_counts(timelines, "mentions", "mention", "account").select(
        "account", "mention", "count"
    ).orderBy(F.desc("count"), "mention", "account")


def account_top_posts(timelines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    check_k(k)
    return top_k_per_group(timelines, ["account"], k, *retweet_order()).orderBy("account", *retweet_order())


def account_peak_day(timelines: DataFrame) -> DataFrame:
    per_day = with_day(timelines).groupBy("account", "day").count()
    best = per_day.groupBy("account").agg(
        F.min(F.struct((-F.col("count")).alias("n"), F.col("day").alias("d"))).alias("_b")
    )
    return best.select("account", F.col("_b")["d"].alias("day"), (-F.col("_b")["n"]).alias("count"))


def account_daily_average(timelines: DataFrame) -> DataFrame:
    per_day = with_day(timelines).groupBy("account", "day").count()
    return per_day.groupBy("account").agg(F.avg("count").cast("double").alias("daily_average"))


def reply_threads(timelines: DataFrame, posts: DataFrame, links: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Replies to each account by the post they answer: account, tweet_id, replies, repliers.

    ``links`` names the post that a reply answers; replies without a link share a row with
    NULL ``tweet_id``. Timeline posts without replies have zeros. Repeats count once.
    """
    account = account_of("in_reply_to_screen_name", contenders).alias("account")
    replies = posts.select(account, F.col("tweet_id").alias("reply"), "user_id").where("account IS NOT NULL AND reply IS NOT NULL")
    answered = links.select(F.col("tweet_id").cast("string").alias("reply"), F.col("in_reply_to_status_id").cast("string").alias("tweet_id"))
    linked = replies.distinct().join(answered.where("tweet_id IS NOT NULL").distinct(), "reply", "left")
    own = timelines.where("tweet_id IS NOT NULL").select("account", "tweet_id")
    every = linked.unionByName(own, allowMissingColumns=True)
    return every.groupBy("account", "tweet_id").agg(
        F.count_distinct("reply").alias("replies"), F.count_distinct("user_id").alias("repliers")
    )
