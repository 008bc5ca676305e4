"""Posting habits that tell automated accounts from people.

One account may write a large part of all posts. Its posts are therefore never sorted in one
task: gaps are taken within each clock hour, and between hours from the first and last post
of each, of which an account has no more than the covered time has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def automation_signs(posts: DataFrame) -> DataFrame:
    """Per user: posts, retweet_share, clients, median_gap_seconds, longest_run_hours.

    ``posts`` has one row per post. The gap is the time to the user's next post, NULL with
    fewer than two timed posts. A run is a row of clock hours in UTC that each hold a post.
    Posts without a user are left out; those without a time count only in the first three.
    """
    posts = posts.where("user_id IS NOT NULL").select("user_id", "retweeted", "source", F.unix_micros("created_at").alias("at"))
    habits = posts.groupBy("user_id").agg(
        F.count("*").alias("posts"), (F.count_if("retweeted") / F.count("*")).alias("retweet_share"), F.count_distinct("source").alias("clients")
    )
    timed = posts.where("at IS NOT NULL").select("user_id", "at", F.floor(F.col("at") / HOUR).alias("hour"))
    before = F.lag("at").over(Window.partitionBy("user_id", "hour").orderBy("at"))
    within = timed.select("user_id", (F.col("at") - before).alias("gap"))
    hours = timed.groupBy("user_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    between = hours.select("user_id", (F.col("first") - F.lag("last").over(by_hour)).alias("gap"))
    gaps = within.union(between).groupBy("user_id").agg((F.median("gap") / 1e6).alias("median_gap_seconds"))
    runs = hours.select("user_id", (F.col("hour") - F.row_number().over(by_hour)).alias("run")).groupBy("user_id", "run").agg(F.count("*").alias("hours"))
    longest = runs.groupBy("user_id").agg(F.max("hours").alias("longest_run_hours"))
    return habits.join(gaps, "user_id", "left").join(longest, "user_id", "left").select(
        *habits.columns, "median_gap_seconds", F.coalesce("longest_run_hours", F.lit(0)).alias("longest_run_hours")
    )
