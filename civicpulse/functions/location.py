"""Free-text profile locations resolved to US state codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.text import col_of, strip_spaces, tidy_string


def location_parts(location: Column | str) -> Column:
    """Comma-separated parts of a location, each stripped of edge whitespace."""
    return F.transform(F.split(col_of(location), ","), strip_spaces)


def state_codes(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """(location, code) for each distinct location of which a part is an alias.

    The first such part decides, and it must equal the alias exactly: 'Albany, New York'
    gives NY, 'Washington, DC' gives WA, 'texas' has no row. Only distinct spellings are
    split and joined.
    """
    places = locations.select("location").where(F.col("location").isNotNull()).distinct()
    parts = places.select("location", F.posexplode(location_parts("location")).alias("pos", "part"))
    hits = parts.join(aliases.select(F.col("alias").alias("part"), "code"), "part")
    first = hits.groupBy("location").agg(F.min(F.struct("pos", "code")).alias("first"))
    return first.select("location", F.col("first")["code"].alias("code"))


def with_state(posts: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace the free-text ``place`` of ``posts`` by ``location``, its state code or NULL.

    Posts without a place match nothing; their keys differ, so that they spread over all
    tasks if the join is shuffled. The codes are dealt out before the join: only then does
    Spark know their size when it joins, and can broadcast few of them or split up the posts of
    a common place, which would else all be sorted by one task.
    """
    absent = F.concat(F.lit("\0"), F.xxhash64("tweet_id", "user_id").cast("string"))
    keyed = posts.withColumn("_place", F.coalesce("place", absent))
    found = codes.select(F.col("location").alias("_place"), tidy_string("code").alias("_code")).hint("rebalance")
    code = F.when(F.col("place").isNotNull(), F.col("_code"))
    return keyed.join(found, "_place", "left").withColumn("location", code).drop("_place", "_code", "place")
