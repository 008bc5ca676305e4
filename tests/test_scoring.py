"""Polarity and emotion scoring against a small invented lexicon."""

from __future__ import annotations

import pytest

from civicpulse.functions.emotion import EMOTIONS, emotion_frequencies
from civicpulse.functions.text import clean_text
from civicpulse.operators.sentiment import with_tone

# Invented valences and roles, made up for these tests.
TONE_ROWS = [
    ("good", 2.0, "word"), ("great", 3.0, "word"), ("hope", 2.0, "word"), ("bad", -2.5, "word"),
    ("awful", -3.0, "word"), ("fear", -2.0, "word"), ("very", None, "booster"),
    ("slightly", None, "dampener"), ("not", None, "negator"),
]
EMOTION_ROWS = [
    ("good", "joy"), ("good", "trust"), ("good", "positive"), ("great", "surprise"), ("great", "positive"),
    ("hope", "anticipation"), ("hope", "positive"), ("bad", "sadness"), ("bad", "negative"),
    ("awful", "anger"), ("awful", "disgust"), ("awful", "negative"), ("fear", "fear"), ("fear", "negative"),
]

CASES = [
    ("is good", 0.4588, "positive"),
    ("is GREAT!!", 0.7443, "positive"),
    ("is very good", 0.5095, "positive"),
    ("is not good", -0.3570, "negative"),
    ("is bad", -0.5423, "negative"),
    ("is good but\nawful", -0.6705, "negative"),
    ("speaks today", 0.0, "neutral"),
    ("brings hope and fear", 0.0, "neutral"),
    ("not very good", -0.4013, "negative"),
    ("slightly good??", 0.4708, "positive"),
    ("GOOD GREAT", 0.7906, "positive"),
]


@pytest.fixture(scope="module")
def tone(spark):
    """The words above among as many others as a published lexicon holds."""
    others = spark.range(7600).selectExpr("concat('word', id) AS token", "1.0D AS valence", "'word' AS role")
    return spark.createDataFrame(TONE_ROWS, "token string, valence double, role string").union(others)


def tones(spark, texts, lexicon):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = with_tone(df.withColumn("text", clean_text("text")), lexicon).select("i", "_tone.score", "_tone.label").collect()
    return [(score, label) for _, score, label in sorted(rows, key=lambda r: r["i"])]


def test_scores_and_labels(spark, tone):
    for (text, want, label), (score, got) in zip(CASES, tones(spark, [c[0] for c in CASES], tone)):
        assert score == pytest.approx(want, abs=1e-4), text
        assert got == label, text


def test_odd_texts(spark, tone):
    (none, _), (long, label) = tones(spark, [None, "good " * 200 + "!!!!!!!"], tone)
    assert none is None and 0.9 < long <= 1.0 and label == "positive"


def frequencies(spark, texts, rows):
    lexicon = spark.createDataFrame(rows, "token string, emotion string")
    found = emotion_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon)
    return {r["text"]: {e: r[e] for e in EMOTIONS} for r in found.collect()}


def test_emotion_frequencies(spark):
    got = frequencies(spark, ["brings hope and fear", "speaks today", "GOOD good", "GOOD good"], EMOTION_ROWS)
    nothing = {e: 0.0 for e in EMOTIONS}
    assert got["brings hope and fear"] == nothing | {"anticipation": 0.25, "positive": 0.25, "fear": 0.25, "negative": 0.25}
    assert got["speaks today"] == nothing
    assert sum(got["GOOD good"].values()) == pytest.approx(1.0)


def test_repeated_lexicon_rows_count_twice(spark):
    got = frequencies(spark, ["worst"], [("worst", "fear"), ("worst", "fear"), ("worst", "anger")])["worst"]
    assert got["fear"] == pytest.approx(2 / 3) and got["anger"] == pytest.approx(1 / 3)
