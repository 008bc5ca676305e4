"""Activity reports over posts: counts, averages and top-k lists.

Each report is a lazy DataFrame. Aggregations aggregate partially before the
shuffle, so a hot hashtag, author or day costs one row per map task. Global
top-k plans as ``TakeOrderedAndProject`` (a bounded heap per task); per-group
top-k plans as a window with a group limit that Spark also applies before the
shuffle, so no task ever holds more than k rows per group from each upstream
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.text import is_retweet, tidy_string
from civicpulse.functions.time import utc_day_of_month, utc_hour

# The four posting clients the device report counts, as the client names read.
DEVICE_CLIENTS = ("Twitter for iPhone", "Twitter for iPad", "Twitter for Android", "Twitter Web App")

DEFAULT_K = 10


def check_k(k: int) -> int:
    if k is None or int(k) < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    return int(k)


def with_day(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add ``day``, the UTC day of month; rows without a timestamp are dropped."""
    return df.where(F.col(ts).isNotNull()).withColumn("day", utc_day_of_month(ts))


def with_hour(df: DataFrame, ts: str = "created_at") -> DataFrame:
    return df.where(F.col(ts).isNotNull()).withColumn("hour", utc_hour(ts))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    k = check_k(k)
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, *order: Column) -> DataFrame:
    """First k rows of each group by ``order``; ties are broken by ``order`` itself."""
    k = check_k(k)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def explode_values(df: DataFrame, array_col: str, name: str, *keep: str) -> DataFrame:
    """One row per non-NULL element of an array column."""
    return df.select(*keep, F.explode(array_col).alias(name)).where(F.col(name).isNotNull())


# ---- corpus reports ---------------------------------------------------------

def device_counts(posts: DataFrame, clients: tuple[str, ...] = DEVICE_CLIENTS) -> DataFrame:
    return posts.where(F.col("source").isin(*clients)).groupBy("source").count()


def post_count(posts: DataFrame) -> DataFrame:
    return count_rows(posts, "posts")


def daily_counts(posts: DataFrame) -> DataFrame:
    return with_day(posts).groupBy("day").count().orderBy("day")


def hourly_counts(posts: DataFrame) -> DataFrame:
    return with_hour(posts).groupBy("hour").count().orderBy("hour")


def language_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("lang").count()


def daily_average(posts: DataFrame) -> DataFrame:
    per_day = with_day(posts).groupBy("day").count()
    return per_day.agg(F.avg("count").cast("double").alias("daily_average"))


def state_counts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("location").isNotNull()).groupBy("location").count()


def peak_day(posts: DataFrame) -> DataFrame:
    per_day = with_day(posts).groupBy("day").count()
    return per_day.orderBy(F.desc("count"), F.asc("day")).limit(1)


def originals(posts: DataFrame) -> DataFrame:
    """Posts that are not retweets; a NULL flag is not an original either."""
    return posts.where(F.col("retweeted") == F.lit(False))


def retweet_order() -> tuple[Column, Column]:
    """Most retweeted first (NULL counts last), then tweet id ascending."""
    return F.desc_nulls_last("retweet_count"), F.asc("tweet_id")


def top_posts(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k(originals(posts), k, *retweet_order())


def rankable(raw: DataFrame) -> DataFrame:
    """Raw records with just the columns normalised that decide a post's rank."""
    return raw.withColumns({"tweet_id": tidy_string("tweet_id"), "retweeted": is_retweet("text")})


def leading_posts_by_day(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k_per_group(with_day(originals(posts)), ["day"], k, *retweet_order())


def top_posts_by_day(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return leading_posts_by_day(posts, k).select(
        "day", "tweet_id", "text", "hashtags", "retweet_count", "favorite_count", "user_name"
    ).orderBy("day", *retweet_order())


def value_counts(posts: DataFrame, array_col: str, name: str, *keys: str) -> DataFrame:
    """Occurrences of each element of an array column, per ``keys``."""
    return explode_values(posts, array_col, name, *keys).groupBy(*keys, name).count()


def top_hashtags(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k(value_counts(posts, "hashtags", "hashtag"), k, F.desc("count"), F.asc("hashtag"))


def top_hashtags_by_day(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    counts = value_counts(with_day(posts), "hashtags", "hashtag", "day")
    return top_k_per_group(counts, ["day"], k, F.desc("count"), F.asc("hashtag")).orderBy(
        "day", F.desc("count"), "hashtag"
    )


def top_mentions(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k(value_counts(posts, "mentions", "mention"), k, F.desc("count"), F.asc("mention"))


def top_mentions_by_day(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    counts = value_counts(with_day(posts), "mentions", "mention", "day")
    return top_k_per_group(counts, ["day"], k, F.desc("count"), F.asc("mention")).orderBy(
        "day", F.desc("count"), "mention"
    )


def distinct_hashtag_count(posts: DataFrame) -> DataFrame:
    tags = explode_values(posts, "hashtags", "hashtag")
    return tags.agg(F.count_distinct("hashtag").alias("distinct_hashtags"))


def top_retweeted_authors(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    counts = posts.where(F.col("rt_from").isNotNull()).groupBy("rt_from").count()
    return top_k(counts, k, F.desc("count"), F.asc("rt_from"))


def top_reply_targets(posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    col = "in_reply_to_screen_name"
    counts = posts.where(F.col(col).isNotNull()).groupBy(col).count()
    return top_k(counts, k, F.desc("count"), F.asc(col))


def renamed_users(posts: DataFrame) -> DataFrame:
    """Users seen under two or more handles, with the handles sorted by code point.

    Distinct (user, handle) pairs are formed first, so the per-user list holds
    at most the user's distinct handles however many posts they wrote.
    """
    pairs = posts.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull()).select(
        "user_id", "user_name"
    ).distinct()
    per_user = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("user_name")).alias("names"), F.count(F.lit(1)).alias("name_count")
    )
    return per_user.where(F.col("name_count") >= 2)


def user_directory(posts: DataFrame) -> DataFrame:
    """Distinct (user_id, user_name) pairs; a renamed user has several."""
    return posts.select("user_id", "user_name").distinct()


def leading_value(counts: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Per group, the value with the largest count, ties to the smallest value.

    A min over struct(-count, value) aggregates partially, unlike a window.
    """
    best = counts.groupBy(*group).agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*group, F.col("_b")["v"].alias(name))
