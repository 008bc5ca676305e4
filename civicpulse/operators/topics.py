"""Main topics of posts, learnt from which words occur together, and their daily shares.

The model looks for anchor words, each of which belongs to one topic only. The words that
occur beside any other word are then a mixture of those beside the anchors, and the parts of
that mixture say how far the word belongs to each topic. One count of word pairs over all
posts is enough to learn from, and it is exact, so runs over the same posts agree.

What the driver holds is the model: pair counts of the ``vocabulary`` most used words.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.text import HTTPS_LINK_RE, MENTION_RE, tokens
from civicpulse.functions.time import utc_date
from civicpulse.sources.staging import stored

# Anchors occur in at least this share of the texts: a topic of fewer is not a main one.
ANCHOR_SHARE = 0.005
LEADING_WORDS = 10
MIXTURE_STEPS = 500
RESULT = "created_on date, topic int, words array<string>, posts bigint, share double, change double"


def anchor_words(beside: np.ndarray, pairs: np.ndarray, common: np.ndarray, topics: int) -> list[int]:
    """Up to ``topics`` rows of ``beside`` that lie farthest from what the earlier ones span.

    A word seen in few ``pairs`` lies off by chance alone, so twice the expected squared
    sampling error is taken off its distance. Only ``common`` words are chosen.
    """
    chance = 2 * (1 - (beside**2).sum(axis=1)) / np.maximum(pairs, 1)
    rest = beside - pairs @ beside / max(pairs.sum(), 1)
    found: list[int] = []
    while len(found) < topics:
        distance = np.where(common & (pairs > 0), (rest**2).sum(axis=1) - chance, 0.0)
        distance[found] = 0.0
        best = int(distance.argmax())
        if distance[best] <= 0:
            break
        if found:
            direction = rest[best] / np.linalg.norm(rest[best])
            rest = rest - np.outer(rest @ direction, direction)
        else:
            rest = beside - beside[best]
        found.append(best)
    return found or [0]


def topic_parts(beside: np.ndarray, anchors: list[int]) -> np.ndarray:
    """How far each word belongs to each topic: the mixture of anchor rows nearest to its own row."""
    corners = beside[anchors]
    among, towards = corners @ corners.T, beside @ corners.T
    parts = np.full(towards.shape, 1 / len(anchors))
    step = 1 / max(among.max(), 1e-12)
    for _ in range(MIXTURE_STEPS):
        slope = parts @ among - towards
        parts = parts * np.exp(-step * (slope - slope.min(axis=1, keepdims=True)))
        parts /= parts.sum(axis=1, keepdims=True)
    return parts


def topic_model(together: np.ndarray, uses: np.ndarray, texts: int, topics: int) -> tuple[np.ndarray, np.ndarray]:
    """(share of each topic, largest first; part of each word in each topic) from counts of word pairs."""
    pairs = together.sum(axis=1)
    beside = together / np.maximum(pairs, 1)[:, None]
    parts = topic_parts(beside, anchor_words(beside, pairs, uses >= ANCHOR_SHARE * texts, topics))
    shares = uses @ parts / uses.sum()
    order = np.argsort(-shares, kind="stable")
    # One more use of each word, spread like all words, keeps a rare word from ruling a topic out.
    smooth = (parts * uses[:, None] + shares) / (uses[:, None] + 1)
    return shares[order], smooth[:, order]


def topic_words(posts: DataFrame) -> DataFrame:
    """``created_on``, ``words`` and ``posts``: each set of words once a day, with its number of posts.

    Words are lower-cased and hold a letter. Links, handles and English stop words are left out.
    """
    text = F.regexp_replace(F.regexp_replace("text", HTTPS_LINK_RE, " "), MENTION_RE, " ")
    stop = F.array(*map(F.lit, sorted(StopWordsRemover.loadDefaultStopWords("english"))))
    words = F.array_except(F.filter(tokens(F.lower(text)), lambda word: word.rlike(r"\p{L}")), stop)
    dated = posts.where("created_at IS NOT NULL").select(utc_date("created_at").alias("created_on"), F.sort_array(words).alias("words"))
    return dated.where(F.size("words") > 0).groupBy("created_on", "words").agg(F.count("*").alias("posts"))


def post_topics(posts: DataFrame, topics: int = 8, vocabulary: int = 1000) -> DataFrame:
    """Share of each topic in the posts of each day, and its change since the day before with posts.

    One row per day and topic: ``created_on`` (UTC), ``topic`` (from 1, largest first), the
    ``words`` that mark it most, ``posts``, ``share`` and ``change`` (NULL on the first day).
    Each post counts for its likeliest topic; shares of a day sum to 1. There are fewer topics
    if the posts do not hold as many.

    The topics are learnt from every text, but copies of one day teach no more than one of them.
    Posts without a date, or without any of the ``vocabulary`` most used words, do not count.
    """
    spark = posts.sparkSession
    texts = stored(topic_words(posts).withColumn("text_id", F.monotonically_increasing_id()), "topic-texts")
    used = texts.select("text_id", "created_on", "posts", F.explode("words").alias("word"))
    top = used.groupBy("word").agg(F.count("*").alias("uses")).orderBy(F.desc("uses"), "word").limit(vocabulary).collect()
    if not top:
        return spark.createDataFrame([], RESULT)
    index = spark.createDataFrame([(row.word, i) for i, row in enumerate(top)], "word string, i int")
    coded = used.join(F.broadcast(index), "word").groupBy("text_id", "created_on", "posts").agg(F.collect_list("i").alias("ids"))
    coded = stored(coded, "topic-codes")

    # Both loops run over vocabulary words only, so a very long text gives no more pairs than the model has.
    pairs = coded.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")).where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).toArrow()
    a, b, n = (counted[name].to_numpy() for name in ("a", "b", "n"))
    together = np.zeros((len(top), len(top)))
    together[a, b] = together[b, a] = n
    uses = np.array([row.uses for row in top], dtype=float)
    shares, parts = topic_model(together, uses, texts.count(), topics)

    lift = np.log(parts / np.maximum(shares, 1e-12))
    marks = np.argsort(-(parts * uses[:, None] * lift), axis=0, kind="stable")[:LEADING_WORDS]
    # Whole millionths add up alike in any order.
    evidence = np.rint(lift * 1e6).astype(int).tolist()
    prior = np.rint(np.log(np.maximum(shares, 1e-12)) * 1e6).astype(int).tolist()
    weights = spark.createDataFrame(list(enumerate(evidence)), "i int, evidence array<bigint>")
    known = coded.select("text_id", "created_on", "posts", F.explode("ids").alias("i")).join(F.broadcast(weights), "i")
    scores = known.groupBy("text_id", "created_on", "posts").agg(
        F.array(*[F.sum(F.col("evidence")[t]) + prior[t] for t in range(len(shares))]).alias("scores")
    )
    chosen = scores.withColumn("topic", F.array_position("scores", F.array_max("scores")))

    def in_topic(t: int):
        words = F.array(*[F.lit(top[i].word) for i in marks[:, t]])
        count = F.coalesce(F.sum(F.when(F.col("topic") == t + 1, F.col("posts"))), F.lit(0))
        return F.struct(F.lit(t + 1).alias("topic"), words.alias("words"), count.alias("posts"))

    daily = chosen.groupBy("created_on").agg(F.sum("posts").alias("all"), F.array(*map(in_topic, range(len(shares)))).alias("topics"))
    share = F.col("posts") / F.col("all")
    rows = daily.select("created_on", "all", F.inline("topics")).withColumn("share", share)
    before = F.lag("share").over(Window.partitionBy("topic").orderBy("created_on"))
    return rows.select("created_on", "topic", "words", "posts", "share", (F.col("share") - before).alias("change"))
