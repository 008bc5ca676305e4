"""Estimates for corpora too large to count exactly.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per task, merged after the shuffle.
- Frequent hashtags use Spark's frequent-items sketch (``approx_top_k``), which
  keeps a fixed number of tags per task whatever the number of distinct ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.activity import explode_values, with_day

# Relative standard deviation of the distinct-count sketches: 1%, so a 5% error
# is a five-sigma event.
DISTINCT_RSD = 0.01


def approx_distinct_hashtags(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    tags = explode_values(posts, "hashtags", "hashtag")
    return tags.agg(F.approx_count_distinct("hashtag", rsd).alias("distinct_hashtags"))


def approx_distinct_users_by_day(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return with_day(posts).groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_top_hashtags(posts: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Tags whose share of all occurrences reaches ``share``, with estimated counts.

    Estimates are never too low, and too high by less than ``error`` of all
    occurrences. So every tag at or above ``share`` is returned, and none below
    ``share - error``.
    """
    tracked = math.ceil(10 / error)
    most = min(tracked, math.ceil(1 / max(share - error, error)))
    tags = explode_values(posts, "hashtags", "hashtag")
    top = tags.agg(F.expr(f"approx_top_k(hashtag, {most}, {tracked})").alias("top"), F.count("hashtag").alias("n"))
    return top.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= share * F.col("n")).select("t.item", "t.count").toDF("hashtag", "count")
