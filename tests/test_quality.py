"""Validation, repeats, sampling, estimates and upserts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from civicpulse.operators.normalize import split_valid
from civicpulse.operators.quality import keep_by_key
from civicpulse.plans import corpus, exchange, quality
from civicpulse.schemas import POST_COLUMNS, RAW_SCHEMA_COLLECTED
from civicpulse.sources.tables import read_table
from tests.compare import duck, rows_of_duck, rows_of_spark

# Invented raw records, each breaking one rule (or none); made up for this test.
BASE = dict(tweet_id="123", created_at=None, user_id_str="42", text="hello", hashtags=None,
            retweet_count=1, favorite_count=2, in_reply_to_screen_name=None, source=None, retweeted=False,
            lang="en", location=None, place_name=None, place_lat=None, place_lon=None, screen_name="ann",
            collected_at=None)


def raw_rows(spark, changes):
    import datetime as dt
    ts = dt.datetime(2028, 10, 1, 12, 0)
    rows = []
    for ch in changes:
        r = dict(BASE, created_at=ts, collected_at=ts)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA_COLLECTED.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA_COLLECTED)


def test_validation_reports_first_rule(spark):
    cases = [
        ({}, None),
        ({"tweet_id": "12a"}, "tweet_id"),
        ({"tweet_id": "1" * 20}, "tweet_id"),
        ({"tweet_id": "12a", "created_at": None}, "tweet_id"),
        ({"created_at": None}, "created_at"),
        ({"user_id_str": None}, "user_id"),
        ({"user_id_str": "x1"}, "user_id"),
        ({"hashtags": '["a"'}, "hashtags"),
        ({"hashtags": '["a",1]'}, "hashtags"),
        ({"hashtags": "[]"}, None),
        ({"retweet_count": -1}, "counts"),
        ({"favorite_count": None}, "counts"),
        ({"text": " \t\n"}, "text"),
        ({"text": None}, "text"),
    ]
    df = raw_rows(spark, [c for c, _ in cases])
    passing, quarantined = split_valid(df)
    assert passing.count() + quarantined.count() == len(cases)
    got = sorted((r["reason"] or "") for r in quarantined.collect())
    assert got == sorted(r for _, r in cases if r)


def test_validation_over_odd_tables_is_a_partition(spark, odd_dir):
    raw = read_table(spark, odd_dir, "tweet_raw")
    passing, quarantined = split_valid(raw)
    assert passing.count() + quarantined.count() == raw.count()


def test_sample_is_repeatable_and_within_bounds(spark, small_dir):
    posts = corpus.ingest_raw_posts(spark, small_dir)
    a = quality.sample_posts(spark, small_dir, 0.3, 7)
    b = keep_by_key(posts.repartition(5), 0.3, 7)
    assert rows_of_spark(a) == rows_of_spark(b)
    kept_ids = {r[0] for r in a.select("tweet_id").distinct().collect()}
    all_ids = posts.select("tweet_id").distinct().count()
    assert abs(len(kept_ids) - 0.3 * all_ids) <= 4 * math.sqrt(all_ids * 0.3 * 0.7)
    # Every record of a kept post is kept.
    assert a.count() == posts.where(F.col("tweet_id").isin(list(kept_ids))).count()
    assert quality.sample_posts(spark, small_dir, 1.0).count() == posts.count()
    assert quality.sample_posts(spark, small_dir, 0.0).count() == 0


def test_estimates_within_bounds(spark, odd_dir):
    con = duck(odd_dir)
    exact = corpus.distinct_hashtag_count(spark, odd_dir).first()[0]
    est = quality.approx_distinct_hashtags(spark, odd_dir).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_users = dict(rows_of_duck(con, quality.EXACT_DISTINCT_USERS_BY_DAY_SQL).keys())
    for day, users in quality.approx_distinct_users_by_day(spark, odd_dir).collect():
        assert abs(users - exact_users[day]) <= 0.05 * exact_users[day]


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_frequent_hashtags_bounds(spark, odd_dir, share):
    exact = {r[0]: r[1] for r in corpus.top_hashtags(spark, odd_dir, k=100000).collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in quality.approx_top_hashtags(spark, odd_dir, share).collect()}
    for tag, c in exact.items():
        if c >= share * n:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= (share - 0.001) * n
        assert abs(est - exact[tag]) <= 0.001 * n


def test_upsert_batches_in_any_order(spark, small_dir, scratch_dir):
    raw = read_table(spark, small_dir, "tweet_raw")
    aliases = read_table(spark, small_dir, "state_aliases")
    day = F.dayofmonth("collected_at")
    batches = [raw.where(day <= 10), raw.where((day > 10) & (day <= 20)), raw.where(day > 20)]
    want = rows_of_spark(quality.upsert_posts(spark, small_dir))
    one = os.path.join(scratch_dir, "one")
    exchange.upsert_posts_batch(spark, one, raw, aliases)
    assert rows_of_spark(exchange.read_post_store(spark, one)) == want
    shuffled = os.path.join(scratch_dir, "shuffled")
    for b in (batches[2], batches[0], batches[1], batches[0]):
        exchange.upsert_posts_batch(spark, shuffled, b, aliases)
    got = exchange.read_post_store(spark, shuffled)
    assert rows_of_spark(got) == want
    assert got.columns == POST_COLUMNS + ["collected_at"]
