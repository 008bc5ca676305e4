"""CSV exchange: round trips keep newlines, quotes, emoji, NULLs and arrays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.json import encode_string_array
from civicpulse.schemas import POSTS_SCHEMA
from civicpulse.sources import csv
from tests.compare import rows_of_spark

# Invented posts with awkward values, made up for this test.
POSTS = [
    ("1", 'Two lines,\none "quote" for @ann #vote 🗳️', "7", "user7", None,
     dt.datetime(2028, 10, 30, 23, 30, 0, 123456), ["vote"], 3, 9, "TweetDeck", False, "en", "WA", None, ["ann"]),
    ("2", "  padded\t", "8", "NA", "bob", dt.datetime(2028, 10, 31, 0, 30), None, 0, 0, None, True, "es",
     None, "carl", None),
    ("3", None, "9", "x", None, None, ["a", "é"], None, None, "Web", None, None, None, None, ["q"]),
]


def test_round_trip(spark, scratch_dir):
    posts = spark.createDataFrame(POSTS, POSTS_SCHEMA)
    target = os.path.join(scratch_dir, "posts")
    csv.write_posts_csv(posts, target)
    dates = sorted(d for d in os.listdir(target) if d.startswith(csv.DATE_COLUMN))
    assert dates == ["created_date=2028-10-30", "created_date=2028-10-31", "created_date=__HIVE_DEFAULT_PARTITION__"]
    back = csv.read_posts_csv(spark, target)
    assert back.schema == posts.schema
    expected = posts.withColumns({
        "text": F.when(F.col("tweet_id") == "2", F.lit("padded")).otherwise(F.col("text")),
        "user_name": F.when(F.col("user_name") == "NA", F.lit(None)).otherwise(F.col("user_name")),
    })
    assert rows_of_spark(back) == rows_of_spark(expected)
    text = csv.read_posts_csv(spark, target, decode=False)
    assert sorted(r[0] for r in text.select("hashtags").collect() if r[0]) == ['["a","é"]', '["vote"]']
    with pytest.raises(Exception):
        csv.write_posts_csv(posts, target)


def test_export_of_the_small_tables(spark, small_dir):
    from civicpulse.plans import corpus, exchange
    back = exchange.export_posts_csv(spark, small_dir)
    posts = corpus.ingest_raw_posts(spark, small_dir)
    want = posts.select(*[encode_string_array(c).alias(c) if c in ("hashtags", "mentions") else F.col(c)
                          for c in posts.columns])
    want = want.select(*[F.when(F.col(c) != "NA", F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in want.dtypes])
    assert rows_of_spark(back) == rows_of_spark(want)


def test_jobs_write_what_the_reports_derive(spark, odd_dir):
    from civicpulse.plans import corpus, exchange, opinion, quality
    for job, report in ((exchange.ingest_posts, corpus.ingest_raw_posts), (exchange.score_posts, opinion.enrich_sentiment),
                        (exchange.ingest_valid_posts, quality.validate_raw_posts), (exchange.merge_posts, quality.upsert_posts)):
        got, want = job(spark, odd_dir), report(spark, odd_dir)
        assert got.dtypes == want.dtypes
        assert rows_of_spark(got) == rows_of_spark(want)


def test_daily_tables_are_never_overwritten(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from civicpulse.sources.daily import read_daily, write_daily
    posts = spark.createDataFrame(POSTS, POSTS_SCHEMA)
    target = os.path.join(scratch_dir, "daily")
    write_daily(posts, target)
    assert rows_of_spark(read_daily(spark, target)) == rows_of_spark(posts)
    with pytest.raises(AnalysisException):
        write_daily(posts.limit(1), target)
    empty = os.path.join(scratch_dir, "empty")
    write_daily(posts.limit(0), empty)
    assert read_daily(spark, empty).schema == posts.schema and read_daily(spark, empty).isEmpty()


def test_valid_records_go_on_to_ingest(spark, odd_dir, scratch_dir):
    from civicpulse.operators.normalize import split_valid
    from civicpulse.plans.context import Corpus
    from civicpulse.plans.exchange import validate_and_ingest
    from civicpulse.sources.daily import read_daily
    corpus = Corpus(spark, odd_dir)
    posts, quarantine = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "quarantine")
    validate_and_ingest(corpus, corpus.raw(), posts, quarantine)
    passing, _ = split_valid(corpus.raw())
    assert rows_of_spark(read_daily(spark, posts)) == rows_of_spark(corpus.posts(raw=passing))


def test_unreadable_store_is_not_taken_for_an_empty_one(spark, scratch_dir):
    from civicpulse.plans.exchange import read_post_store
    assert read_post_store(spark, os.path.join(scratch_dir, "none")) is None
    broken = os.path.join(scratch_dir, "broken", "version=0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")
    with pytest.raises(Exception):
        read_post_store(spark, os.path.dirname(broken))


def test_reports_read_stored_scored_posts(spark, odd_dir, scratch_dir):
    import shutil

    from civicpulse.plans import opinion
    from civicpulse.plans.context import Corpus
    from civicpulse.sources.daily import write_daily
    stored, tables = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "tables")
    write_daily(Corpus(spark, odd_dir).scored(), stored)
    # A folder without posts or lexicon: what needs only the stored table must not miss them.
    os.makedirs(tables)
    for name in ("contenders", "state_weights"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), tables)
    for report in (opinion.sentiment_counts, opinion.mean_sentiment_by_state, opinion.electoral_tally, opinion.opinion_dashboard):
        assert rows_of_spark(report(spark, tables, stored=stored)) == rows_of_spark(report(spark, odd_dir))


def test_scored_posts_survive_csv(spark, odd_dir, scratch_dir):
    from civicpulse.operators import election
    from civicpulse.plans import exchange, opinion
    from civicpulse.plans.context import Corpus
    from civicpulse.schemas import SCORED_SCHEMA
    # Made up for this test: text that the dialect has to quote, and values that read back as NULL.
    day = dt.datetime(2028, 10, 1, 23, 59, 59, 123456)
    rows = [
        ("1", ' a, "quoted" \\ word 🗳️ ', "7", "Hale", -0.4215, "negative", "Voss", "TX", day),
        ("1", 'ends in a backslash \\', "7", "Hale", 0.1, "positive", "Hale", None, None),
        ("2", "NA", "8", "Voss", 0.0, "neutral", None, "", day),
    ]
    target = os.path.join(scratch_dir, "scored")
    csv.write_scored_csv(spark.createDataFrame(rows, SCORED_SCHEMA), target)
    want = [rows[0][:1] + (rows[0][1].strip(),) + rows[0][2:], rows[1], ("2", None, *rows[2][2:7], None, day)]
    back = csv.read_scored_csv(spark, target)
    assert back.dtypes == spark.createDataFrame([], SCORED_SCHEMA).dtypes
    assert rows_of_spark(back) == rows_of_spark(spark.createDataFrame(want, SCORED_SCHEMA))

    exported, corpus = exchange.export_scored_csv(spark, odd_dir), Corpus(spark, odd_dir)
    assert exported.count() == corpus.scored().count()
    tally = election.electoral_tally(exported, corpus.tables.state_weights, corpus.contenders)
    assert rows_of_spark(tally) == rows_of_spark(opinion.electoral_tally(spark, odd_dir))


def test_hashtag_report_reads_stored_posts(spark, odd_dir, scratch_dir):
    from civicpulse.plans import opinion
    from civicpulse.plans.context import Corpus
    from civicpulse.sources.daily import write_daily
    stored = os.path.join(scratch_dir, "scored")
    write_daily(Corpus(spark, odd_dir).scored(keep=("hashtags",)), stored)
    # The folder has no tables: the report needs the stored posts alone.
    assert rows_of_spark(opinion.hashtag_sentiment(spark, scratch_dir, stored)) == rows_of_spark(opinion.hashtag_sentiment(spark, odd_dir))
