"""Topics planted in made-up posts are found again, with their daily shares."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicpulse.operators.topics import RESULT, post_topics
from tests.compare import rows_of_spark

POSTS = "text string, created_at timestamp"
PLANTED = {
    "money": ["budget", "taxes", "wages", "prices", "jobs", "trade", "banks", "debt"],
    "health": ["doctors", "clinics", "vaccines", "nurses", "patients", "hospitals", "insurance", "medicine"],
    "climate": ["storms", "floods", "drought", "emissions", "solar", "wind", "coal", "forests"],
}
COMMON = ["people", "today", "new", "city"]
# Posts of each topic per day.
DAYS = {1: {"money": 60, "health": 30, "climate": 10}, 2: {"money": 50, "health": 20, "climate": 30}}


def planted_posts() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for day, counts in DAYS.items():
        for topic, n in counts.items():
            for _ in range(n):
                words = draw.sample(PLANTED[topic], 5) + draw.sample(COMMON, 1) + ["the", "@someone", "https://t.example/x"]
                draw.shuffle(words)
                rows.append((" ".join(words), dt.datetime(2028, 10, day, draw.randrange(24))))
    return rows


def test_planted_topics_are_found_again(spark):
    rows = planted_posts()
    got = post_topics(spark.createDataFrame(rows, POSTS), topics=3)
    assert got.dtypes == spark.createDataFrame([], RESULT).dtypes
    found = {}
    for row in got.collect():
        names = [name for name, words in PLANTED.items() if set(row.words[:6]) <= set(words)]
        assert len(names) == 1, row.words
        found[row.created_on.day, names[0]] = row
    for day, counts in DAYS.items():
        assert {name: found[day, name].posts for name in counts} == counts
        assert sum(found[day, name].share for name in counts) == pytest.approx(1)
    assert found[1, "money"].change is None
    assert found[2, "climate"].change == pytest.approx(0.2)
    random.Random(1).shuffle(rows)
    again = post_topics(spark.createDataFrame(rows, POSTS).repartition(5), topics=3)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_copies_count_in_shares_but_teach_once(spark):
    rows = planted_posts()
    copied = rows + [rows[0]] * 500
    topics = {row.topic: row for row in post_topics(spark.createDataFrame(copied, POSTS), topics=3).where("day(created_on) = 1").collect()}
    assert sorted(row.posts for row in topics.values()) == [10, 30, 560]
    assert sum(row.share for row in topics.values()) == pytest.approx(1)


def test_odd_posts(spark):
    day = dt.datetime(2028, 10, 1)
    empty = spark.createDataFrame([], POSTS)
    assert post_topics(empty).collect() == []
    none = spark.createDataFrame([(None, day), ("", day), ("the 12 !!", day), ("budget", None)], POSTS)
    assert post_topics(none).collect() == []
    one = post_topics(spark.createDataFrame([("Budget", day), ("budget", day)], POSTS)).collect()
    assert [(r.topic, r.words, r.posts, r.share, r.change) for r in one] == [(1, ["budget"], 2, 1.0, None)]
    long = " ".join(f"word{i}" for i in range(50_000))
    assert sum(r.posts for r in post_topics(spark.createDataFrame([(long, day), ("word1", day)], POSTS), vocabulary=50).collect()) == 2
