"""Data-quality reports over raw records: repeats, lateness, sampling, locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.time import whole_days_between


def duplicate_tweets(raw: DataFrame) -> DataFrame:
    """Post ids in two or more records, with their record and collection counts."""
    per_id = raw.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("collected_at").alias("collections")
    )
    return per_id.where(F.col("records") >= 2)


def late_post_counts(raw: DataFrame) -> DataFrame:
    """Records per whole number of days between writing and collection."""
    dated = raw.where(F.col("created_at").isNotNull())
    return dated.groupBy(whole_days_between("created_at", "collected_at").alias("late_days")).count()


def resolve_locations(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct free-text location with its state code, or NULL."""
    places = raw.select("location").where(F.col("location").isNotNull()).distinct()
    return places.join(codes, "location", "left").select("location", "code")


def keep_by_key(df: DataFrame, fraction: float, seed: int = 42, key: str = "tweet_id") -> DataFrame:
    """Rows whose key hashes below ``fraction``: repeatable and independent of partitioning.

    The decision is a function of (seed, key) alone, so every record of a post
    is kept or dropped together, on any cluster and after any retry.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.where(F.lit(False))
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return df.where(u < F.lit(float(fraction)))
