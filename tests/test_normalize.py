"""States of posts, with and without a place."""

from __future__ import annotations

from civicpulse.functions.location import with_state


def test_posts_without_a_place_match_nothing(spark):
    posts = spark.createDataFrame([("1", "a", "LA, CA"), ("2", "a", None), ("3", None, "abroad")], "tweet_id string, user_id string, place string")
    codes = spark.createDataFrame([("LA, CA", "LA"), ("CA", "CA")], "location string, code string")
    got = with_state(posts, codes)
    assert got.columns == ["tweet_id", "user_id", "location"]
    assert {r["tweet_id"]: r["location"] for r in got.collect()} == {"1": "LA", "2": None, "3": None}
