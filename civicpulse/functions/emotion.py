"""Emotion frequencies of texts against a word-emotion lexicon.

A lexicon in the form of Mohammad and Turney's word-emotion association list gives a token
one or more of ten keys. Each occurrence of a token yields one match per lexicon row of that
token; a key's frequency is its matches over all matches of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.text import tokens

# The ten emotion keys, in the order reports list them.
EMOTIONS = (
    "anger", "anticipation", "disgust", "fear", "joy",
    "sadness", "surprise", "trust", "positive", "negative",
)


def emotion_frequencies(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct ``text`` with one column per emotion; all zero when nothing matches."""
    texts = texts.select("text").distinct()
    words = texts.select("text", F.explode(tokens("text")).alias("word")).select("text", F.lower("word").alias("token"))
    matches = words.join(lexicon.select("token", "emotion"), "token")
    shares = matches.groupBy("text").agg(
        *[(F.count_if(F.col("emotion") == F.lit(e)) / F.count("*")).alias(e) for e in EMOTIONS]
    )
    return texts.join(shares, "text", "left").fillna(0.0, list(EMOTIONS))
