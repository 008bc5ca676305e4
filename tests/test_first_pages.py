"""Account pages and score quartiles on small rows, made up for these tests."""

from __future__ import annotations

from civicpulse.operators import opinion, timeline


def test_top_posts_of_each_account(spark):
    rows = [("a", "1", 5), ("a", "2", 9), ("a", "3", None), ("b", "4", 1), ("a", "0", 5)]
    posts = spark.createDataFrame(rows, "account string, tweet_id string, retweet_count long")
    posts = posts.selectExpr("*", *(f"CAST(NULL AS STRING) AS {c}" for c in ("text", "user_name", "source", "lang")),
                             "CAST(NULL AS ARRAY<STRING>) AS hashtags", "0L AS favorite_count", "current_timestamp() AS created_at")
    found = [(r["account"], r["tweet_id"]) for r in timeline.account_top_posts(posts, 2).collect()]
    assert sorted(found) == [("a", "0"), ("a", "2"), ("b", "4")]


def test_quartiles_of_scores(spark):
    rows = [("hale", i / 100) for i in range(1, 101)] + [("voss", 0.5)]
    found = opinion.approx_sentiment_quantiles(spark.createDataFrame(rows, "subject string, sentiment_score float")).collect()
    got = {(r["subject"], r["quantile"]): round(r["sentiment_score"], 2) for r in found}
    assert got == {("hale", 0.25): 0.25, ("hale", 0.5): 0.5, ("hale", 0.75): 0.75, ("voss", 0.25): 0.5, ("voss", 0.5): 0.5, ("voss", 0.75): 0.5}
