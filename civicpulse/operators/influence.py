"""Influence of accounts in the retweet network: PageRank over who retweets whom.

An account's influence comes from those who retweet it, each of whom shares theirs among all
the accounts they retweet. Influence of accounts that retweet nobody spreads evenly over all.

That even share is the same for every account, so it only scales the result. The rounds
therefore run without it, and one division at the end brings the total to 1. Accounts that
nobody retweets, usually the great majority, all have the same influence, and what they pass
on never changes. It is summed up once, so the rounds touch only links between accounts that
are retweeted themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.sources.staging import stored

DAMPING = 0.85
ROUNDS_PER_TABLE = 4


def endorsements_between_accounts(posts: DataFrame) -> DataFrame:
    """``endorser`` and ``endorsed``: each pair of accounts of which one retweets the other, once."""
    pairs = posts.select(F.col("user_name").alias("endorser"), F.col("rt_from").alias("endorsed"))
    return pairs.where("endorser != endorsed").distinct()


def retweet_influence(posts: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """``user_name`` and ``influence`` of every account that retweets or is retweeted.

    Influences are positive and sum to 1. Rounds end when none has grown by more than
    ``tolerance`` of its value since the last stored table. Repeated posts, retweets of
    oneself and posts without a handle change nothing; without retweets there are no rows.
    """
    links = stored(endorsements_between_accounts(posts), "endorsements")
    choices = links.groupBy("endorser").agg(F.count("*").alias("choices"))
    endorsed = links.select(F.col("endorsed").alias("endorser")).distinct().withColumn("known", F.lit(True))
    accounts = stored(choices.join(endorsed, "endorser", "full").select(
        F.col("endorser").alias("user_name"), "choices", F.coalesce("known", F.lit(False)).alias("known")
    ), "accounts")

    givers = accounts.where("choices > 0").select(F.col("user_name").alias("endorser"), (1 / F.col("choices")).alias("part"), "known")
    shares = stored(links.join(givers, "endorser"), "endorsement-shares")
    fixed = shares.where("NOT known").groupBy("endorsed").agg(F.sum("part").alias("fixed"))
    among = shares.where("known").select("endorser", "endorsed", "part")
    known = accounts.where("known").join(fixed.withColumnRenamed("endorsed", "user_name"), "user_name", "left")
    start = 1 + damping * F.coalesce("fixed", F.lit(0.0))
    ranks = stored(known.select("user_name", start.alias("base"), start.alias("influence")), "influence")

    while True:
        after = ranks
        for _ in range(ROUNDS_PER_TABLE):
            given = among.join(after.select(F.col("user_name").alias("endorser"), "influence"), "endorser")
            given = given.groupBy(F.col("endorsed").alias("user_name")).agg(F.sum(F.col("influence") * F.col("part")).alias("given"))
            after = ranks.select("user_name", "base").join(given, "user_name", "left").select(
                "user_name", "base", (F.col("base") + damping * F.coalesce("given", F.lit(0.0))).alias("influence")
            )
        before = ranks.select("user_name", F.col("influence").alias("before"))
        grown = stored(after.join(before, "user_name").withColumn("growth", F.col("influence") / F.col("before") - 1), "influence")
        ranks = grown.select("user_name", "base", "influence")
        if (grown.agg(F.max("growth")).first()[0] or 0.0) <= tolerance:
            break

    every = ranks.select("user_name", "influence").union(accounts.where("NOT known").select("user_name", F.lit(1.0)))
    total = every.agg(F.sum("influence")).first()[0]
    return every.select("user_name", (F.col("influence") / F.lit(total)).alias("influence"))
