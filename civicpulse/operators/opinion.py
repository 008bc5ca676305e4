"""Opinion reports over scored posts: label counts, mean scores, supporters.

Means of the 32-bit scores are taken over their exact four-place decimal
values, so a mean does not depend on the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.subject import Contender
from civicpulse.functions.time import utc_date
from civicpulse.operators.activity import DEFAULT_K, check_k, explode_values, leading_value, top_k, with_day

SENTIMENTS = ("positive", "negative", "neutral")


def mean_score(score: Column | str = "sentiment_score") -> Column:
    """Mean of four-place scores, summed exactly as decimals."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.sum(s.cast("decimal(12,4)")).cast("double") / F.count(s)).alias("mean_sentiment_score")


def _known(df: DataFrame, value: str, allowed: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows of ``df`` when ``value`` is allowed, else no rows (an unknown label)."""
    return df if value in allowed else df.where(F.lit(False))


def about(scored: DataFrame, candidate: str, contenders: list[Contender]) -> DataFrame:
    return _known(scored, candidate, [c.label for c in contenders]).where(F.col("subject") == F.lit(candidate))


def with_label(scored: DataFrame, sentiment: str) -> DataFrame:
    return _known(scored, sentiment, SENTIMENTS).where(F.col("sentiment") == F.lit(sentiment))


def sentiment_counts(scored: DataFrame, contenders: list[Contender], candidate: str) -> DataFrame:
    return about(scored, candidate, contenders).groupBy("sentiment").count()


def sentiment_counts_by_day(scored: DataFrame, contenders: list[Contender], candidate: str,
                            sentiment: str) -> DataFrame:
    rows = with_label(about(scored, candidate, contenders), sentiment)
    return with_day(rows).groupBy("day").count().orderBy("day")


def stance_counts_by_day(scored: DataFrame, contenders: list[Contender], candidate: str) -> DataFrame:
    """Days of posts backing the candidate: positive about it or negative about its opponent."""
    rows = _known(scored, candidate, [c.label for c in contenders]).where(F.col("stance") == F.lit(candidate))
    return with_day(rows).groupBy("day").count().orderBy("day")


def mean_sentiment_by_state(scored: DataFrame, contenders: list[Contender], candidate: str) -> DataFrame:
    rows = about(scored, candidate, contenders).where(F.col("location").isNotNull())
    return rows.groupBy("location").agg(mean_score()).orderBy("location")


def mean_sentiment_by_day(scored: DataFrame, contenders: list[Contender], candidate: str) -> DataFrame:
    return with_day(about(scored, candidate, contenders)).groupBy("day").agg(mean_score()).orderBy("day")


def sentiment_counts_by_state(scored: DataFrame, contenders: list[Contender], candidate: str,
                              sentiment: str) -> DataFrame:
    rows = with_label(about(scored, candidate, contenders), sentiment).where(F.col("location").isNotNull())
    return rows.groupBy("location").count().orderBy("location")


def leaders_with_handles(counts: DataFrame, posts: DataFrame, k: int) -> DataFrame:
    """Top k users of ``counts`` (user_id, count), then one row per handle they used.

    The k leaders are found first (a bounded heap per task); only then are the
    posts searched for the handles of those k ids, so the full user directory is
    never built.
    """
    k = check_k(k)
    leaders = top_k(counts, k, F.desc("count"), F.asc("user_id"))
    ids = leaders.select("user_id")
    handles = posts.join(ids, "user_id", "left_semi").select("user_id", "user_name").distinct()
    return leaders.join(handles, "user_id").select("user_id", "count", "user_name")


def user_counts(scored: DataFrame, contenders: list[Contender], candidate: str, sentiment: str) -> DataFrame:
    rows = with_label(about(scored, candidate, contenders), sentiment).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").count()


def top_supporters(scored: DataFrame, posts: DataFrame, contenders: list[Contender], candidate: str,
                   k: int = DEFAULT_K) -> DataFrame:
    return leaders_with_handles(user_counts(scored, contenders, candidate, "positive"), posts, k)


def top_detractors(scored: DataFrame, posts: DataFrame, contenders: list[Contender], candidate: str,
                   k: int = DEFAULT_K) -> DataFrame:
    return leaders_with_handles(user_counts(scored, contenders, candidate, "negative"), posts, k)


def subject_counts_by_day(scored: DataFrame) -> DataFrame:
    return with_day(scored).groupBy("day", "subject").count()


def state_opinion_report(scored: DataFrame) -> DataFrame:
    rows = scored.where(F.col("location").isNotNull())
    label = F.col("sentiment")
    return rows.groupBy("location", "subject").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(label == F.lit(s)).alias(s) for s in SENTIMENTS],
        mean_score(),
    )


def hashtag_sentiment(scored_with_tags: DataFrame) -> DataFrame:
    """Per tag and subject: rows carrying the tag (once per row) and their mean score."""
    tagged = scored_with_tags.select(
        "subject", "sentiment_score", F.explode(F.array_distinct("hashtags")).alias("hashtag")
    ).where(F.col("hashtag").isNotNull())
    return tagged.groupBy("hashtag", "subject").agg(F.count(F.lit(1)).alias("posts"), mean_score())


def daily_report(posts: DataFrame, scored: DataFrame) -> DataFrame:
    """Per day: posts, retweets, active users, leading hashtag and scored-post sentiment.

    Three per-day aggregates are joined; each has at most 31 rows.
    """
    dated = with_day(posts)
    activity = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("retweeted")).alias("retweets"),
        F.count_distinct("user_id").alias("users"),
    )
    tag_counts = explode_values(dated, "hashtags", "hashtag", "day").groupBy("day", "hashtag").count()
    leading = leading_value(tag_counts, ["day"], "hashtag", "top_hashtag")
    opinion = with_day(scored).groupBy("day").agg(F.count(F.lit(1)).alias("scored"), mean_score())
    report = activity.join(leading, "day", "left").join(opinion, "day", "left")
    return report.select(
        "day", "posts", "retweets", "users", "top_hashtag",
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"), "mean_sentiment_score",
    ).orderBy("day")


def dashboard_panels(scored: DataFrame) -> DataFrame:
    """Posts and mean score per panel, bucket, subject and sentiment, from one pass over the posts.

    Panels are the total, each UTC date, each state and each user. A post without a date,
    state or user is left out of that panel only.
    """
    buckets = {"total": F.lit("all"), "date": utc_date("created_at").cast("string"), "state": F.col("location"), "user": F.col("user_id")}
    placed = F.inline(F.array(*[F.struct(F.lit(p).alias("panel"), b.alias("bucket")) for p, b in buckets.items()]))
    rows = scored.select("subject", "sentiment", "sentiment_score", placed).where("bucket IS NOT NULL")
    return rows.groupBy("panel", "bucket", "subject", "sentiment").agg(F.count("*").alias("posts"), mean_score())


QUARTILES = (0.25, 0.5, 0.75)


def approx_sentiment_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of scores per subject (rank error at most n / accuracy)."""
    qs = scored.groupBy("subject").agg(
        F.percentile_approx("sentiment_score", list(QUARTILES), accuracy).alias("_q")
    )
    return qs.select(
        "subject",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUARTILES]).alias("quantile"),
                              F.col("_q").alias("sentiment_score"))),
    ).select("subject", F.col("quantile").cast("double"), F.col("sentiment_score").cast("float"))
