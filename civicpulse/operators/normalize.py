"""Raw collected records to typed, normalised posts; validation and upsert.

``normalize_records`` is a single projection over the scan. ``normalize_posts`` adds the
state code, by a join with the distinct locations that have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.json import decode_string_array, is_string_array_json
from civicpulse.functions.location import with_state
from civicpulse.functions.text import (
    UNICODE_SPACE_CLASS,
    client_name,
    empty_array_to_null,
    extract_mentions,
    is_retweet,
    retweet_author,
    strip_retweet_markers,
    tidy_string,
)
from civicpulse.schemas import POST_COLUMNS


def normalize_posts(raw: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``normalize_records`` with ``location``, the state code that ``codes`` gives for the place."""
    return with_state(normalize_records(raw, keep), codes).select(*POST_COLUMNS, *keep)


def normalize_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise raw records, one output row per input row (repeats stay).

    - ``source`` becomes the client name inside the first anchor;
    - ``retweeted`` is recomputed from the text's retweet markers and
      ``rt_from`` names the first marker's author;
    - markers are deleted from ``text`` and ``mentions`` lists the '@' names left;
    - ``hashtags`` JSON is parsed (malformed gives NULL);
    - ``place`` is the author's location as written;
    - every string loses edge whitespace, and empty strings and arrays become NULL.

    ``keep`` names extra raw columns to carry through, such as ``collected_at``.
    """
    text = F.col("text")
    stripped = F.col("_stripped")
    cols = [
        tidy_string("tweet_id").alias("tweet_id"),
        tidy_string(stripped).alias("text"),
        tidy_string("user_id_str").alias("user_id"),
        tidy_string("screen_name").alias("user_name"),
        tidy_string("in_reply_to_screen_name").alias("in_reply_to_screen_name"),
        F.col("created_at"),
        empty_array_to_null(decode_string_array("hashtags")).alias("hashtags"),
        F.col("retweet_count"),
        F.col("favorite_count"),
        tidy_string(client_name("source")).alias("source"),
        is_retweet(text).alias("retweeted"),
        tidy_string("lang").alias("lang"),
        F.col("location").alias("place"),
        tidy_string(retweet_author(text)).alias("rt_from"),
        empty_array_to_null(extract_mentions(stripped)).alias("mentions"),
    ]
    marked = raw.withColumn("_stripped", strip_retweet_markers(text))
    return marked.select(*cols, *[F.col(c) for c in keep])


DIGITS_1_19_RE = r"^[0-9]{1,19}\z"
DIGITS_RE = r"^[0-9]+\z"
BLANK_RE = "^" + UNICODE_SPACE_CLASS + r"*\z"

# Validation rules in the order they are checked; the first broken one is reported.
VALIDATION_RULES = ("tweet_id", "created_at", "user_id", "hashtags", "counts", "text")


def validation_reason(raw: DataFrame | None = None) -> Column:
    """Name of the first rule a raw record breaks, or NULL when it breaks none."""
    tid, uid, tags, text = F.col("tweet_id"), F.col("user_id_str"), F.col("hashtags"), F.col("text")
    rt, fav = F.col("retweet_count"), F.col("favorite_count")
    return (
        F.when(tid.isNull() | ~tid.rlike(DIGITS_1_19_RE), F.lit("tweet_id"))
        .when(F.col("created_at").isNull(), F.lit("created_at"))
        .when(uid.isNull() | ~uid.rlike(DIGITS_RE), F.lit("user_id"))
        .when(tags.isNotNull() & ~is_string_array_json(tags), F.lit("hashtags"))
        .when(rt.isNull() | fav.isNull() | (rt < 0) | (fav < 0), F.lit("counts"))
        .when(text.isNull() | text.rlike(BLANK_RE), F.lit("text"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, quarantined rows as tweet_id, collected_at, reason)."""
    checked = raw.withColumn("_reason", validation_reason())
    passing = checked.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = checked.where(F.col("_reason").isNotNull()).select(
        "tweet_id", "collected_at", F.col("_reason").alias("reason")
    )
    return passing, quarantined


def latest_records(posts: DataFrame, key: str = "tweet_id", order: str = "collected_at") -> DataFrame:
    """One row per key: the row with the latest ``order`` value.

    Rows are shuffled first, because choosing among whole rows sorts them: so each task sorts
    one shuffled partition and not all that it reads. Rows equal in key and order value must be
    identical (they are copies).
    """
    cols = [c for c in posts.columns if c != key]
    latest = posts.repartition(key).groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select(key, *[F.col("_r")[c].alias(c) for c in cols]).select(*posts.columns)
