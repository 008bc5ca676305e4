"""Streaming jobs over landing files: equal to the batch results, and safe to restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.time import utc_date
from civicpulse.operators import election
from civicpulse.operators.activity import explode_values
from civicpulse.operators.opinion import mean_score
from civicpulse.plans import corpus, opinion
from civicpulse.sources.tables import read_table
from civicpulse.streaming import jobs
from tests.compare import rows_of_spark


def hour():
    return F.window("created_at", "1 hour").start.alias("window_start")


def land(spark, small_dir, landing, late):
    """Land the records of the first or of the later collection dates."""
    raw = read_table(spark, small_dir, "tweet_raw").withColumn("day", utc_date("collected_at"))
    half = raw.where((F.col("day") > F.lit("2028-10-15")) == F.lit(late))
    half.repartition("day").write.mode("append").partitionBy("day").parquet(landing)


@pytest.fixture()
def run(spark, small_dir, scratch_dir):
    """Runs a job over the later dates, stops it, lands the first dates and resumes."""
    landing, paths = os.path.join(scratch_dir, "landing"), jobs.StreamPaths.under(scratch_dir, "job")

    def twice(job, *dims):
        for late in (True, False):
            land(spark, small_dir, landing, late)
            job(jobs.read_landing(spark, landing, 8), *dims, paths)
        return paths

    return twice


@pytest.fixture()
def dims(spark, small_dir):
    return jobs.Dimensions.load(spark, small_dir)


def test_posts(spark, small_dir, run, dims):
    got, want = jobs.read_stored(spark, run(jobs.ingest_stream, dims)), corpus.ingest_raw_posts(spark, small_dir)
    assert got.columns == want.columns and rows_of_spark(got) == rows_of_spark(want)


def test_scored_posts(spark, small_dir, run, dims):
    got, want = jobs.read_stored(spark, run(jobs.enrich_stream, dims)), opinion.enrich_sentiment(spark, small_dir)
    assert got.columns == want.columns and rows_of_spark(got) == rows_of_spark(want)


def test_hourly_reports(spark, small_dir, run):
    posts = corpus.ingest_raw_posts(spark, small_dir).where("created_at IS NOT NULL")
    got = jobs.read_hourly_counts(spark, run(jobs.hourly_counts_stream))
    assert rows_of_spark(got) == rows_of_spark(posts.groupBy(hour()).count())


def test_trending_hashtags(spark, small_dir, run):
    posts = corpus.ingest_raw_posts(spark, small_dir).where("created_at IS NOT NULL")
    uses = {}
    for start, tag, n in explode_values(posts.withColumn("h", hour()), "hashtags", "tag", "h").groupBy("h", "tag").count().collect():
        uses.setdefault(start, []).append((-n, tag))
    want = {(start, tag, -n) for start, tags in uses.items() for n, tag in sorted(tags)[:3]}
    got = jobs.read_trending_hashtags(spark, run(jobs.trending_hashtags_stream))
    assert {tuple(r) for r in got.select("window_start", "hashtag", "count").collect()} == want


def test_sentiment_by_hour(spark, small_dir, run, dims):
    scored = opinion.enrich_sentiment(spark, small_dir).where("created_at IS NOT NULL")
    want = scored.groupBy(hour(), "subject").agg(F.count("*"), mean_score())
    assert rows_of_spark(jobs.read_sentiment_by_hour(spark, run(jobs.sentiment_by_hour_stream, dims))) == rows_of_spark(want)


def test_user_activity(spark, small_dir, run):
    posts = corpus.ingest_raw_posts(spark, small_dir).where("user_id IS NOT NULL")
    want = posts.groupBy("user_id").agg(F.count("*"), F.count_if("retweeted"), F.max("created_at"), F.sort_array(F.collect_set("user_name")))
    assert rows_of_spark(jobs.read_user_activity(spark, run(jobs.user_activity_stream))) == rows_of_spark(want)


def test_tally_of_every_date(spark, small_dir, run, dims):
    got = {}
    for day, *row in jobs.read_tally(spark, run(jobs.electoral_tally_stream, dims)).collect():
        got.setdefault(day, set()).add(tuple(row))
    raw = read_table(spark, small_dir, "tweet_raw").withColumn("day", utc_date("collected_at"))
    days = [r[0] for r in raw.select("day").distinct().orderBy("day").collect()]
    assert set(got) >= set(days[days.index(min(got)):])
    for day in (days[len(days) // 3], days[len(days) // 2], days[-1]):
        scored = dims.scored(raw.where(F.col("day") <= F.lit(day)))
        assert got.get(day, set()) == {tuple(r) for r in election.electoral_tally(scored, dims.weights, dims.contenders).collect()}


def test_nothing_landed(spark, small_dir, scratch_dir, dims):
    landing, paths = os.path.join(scratch_dir, "landing"), jobs.StreamPaths.under(scratch_dir, "job")
    read_table(spark, small_dir, "tweet_raw").limit(0).write.parquet(landing)
    jobs.electoral_tally_stream(jobs.read_landing(spark, landing), dims, paths)
    assert jobs.read_tally(spark, paths).isEmpty()
