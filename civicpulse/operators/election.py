"""Positive posts rolled up to votes, state winners and weighted electoral votes.

The chain has two user-level aggregations and one state-level one:

1. per (user, state): positive posts about each contender, aggregated
   partially before the shuffle, so a hot relay account is combined map-side;
2. per user, from those cells: the contender with more posts (the vote) and the
   state with most posts (the home state), in the same aggregation, with no
   join between votes and homes;
3. per state: voters for each contender and the winner, then weights joined to
   the at-most-fifty-one winning states.

A negative post never counts here: opinion is only what a user endorses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.subject import NEUTRAL, Contender
from civicpulse.functions.time import utc_date


def endorsements(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Positive posts with an author: (user_id, stance, location), stance being the subject."""
    return scored.where(
        (F.col("sentiment") == F.lit("positive")) & F.col("user_id").isNotNull() & F.col("subject").isNotNull()
    ).select("user_id", F.col("subject").alias("stance"), "location", *keep)


def majority(counts: list[Column], labels: list[str]) -> Column:
    """The label with the single largest count; a tie for the largest gives 'neutral'."""
    if not labels:
        return F.lit(NEUTRAL)
    top = F.greatest(*counts) if len(counts) > 1 else counts[0]
    n_top = sum((F.when(c == top, 1).otherwise(0) for c in counts), F.lit(0))
    winner = F.coalesce(*[F.when(c == top, F.lit(lab)) for c, lab in zip(counts, labels)], F.lit(NEUTRAL))
    return F.when(n_top == 1, winner).otherwise(F.lit(NEUTRAL))


def _count_cols(labels: list[str]) -> list[str]:
    return [f"n_{i}" for i in range(len(labels))]


def user_profiles(endorse: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Per user: endorsement counts per contender, vote and home state."""
    return user_profiles_from_counts(endorse.withColumn("n", F.lit(1)), contenders)


def user_profiles_from_counts(endorse: DataFrame, contenders: list[Contender], by: tuple[str, ...] = ()) -> DataFrame:
    """``user_profiles`` over (user_id, stance, location, n) rows, n endorsements each, apart for each ``by``."""
    labels = [c.label for c in contenders]
    ncols = _count_cols(labels)
    cells = endorse.groupBy(*by, "user_id", "location").agg(
        *[F.sum(F.when(F.col("stance") == F.lit(lab), F.col("n")).otherwise(F.lit(0))).alias(n)
          for lab, n in zip(labels, ncols)]
    )
    total = sum((F.col(n) for n in ncols), F.lit(0))
    ranked_state = F.when(
        F.col("location").isNotNull(), F.struct((-total).alias("neg"), F.col("location").alias("code"))
    )
    per_user = cells.groupBy(*by, "user_id").agg(
        *[F.sum(n).alias(n) for n in ncols], F.min(ranked_state).alias("_home")
    )
    return per_user.select(
        *by,
        "user_id",
        *ncols,
        majority([F.col(n) for n in ncols], labels).alias("stance"),
        F.col("_home")["code"].alias("location"),
    )


def user_home_state(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("location").isNotNull()).select("user_id", "location")


def user_vote(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "stance")


def weekly_vote_switches(scored: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Users by week (its Monday), their vote before and their vote in that week.

    A week's vote counts only that week's endorsements. It is compared with the user's
    latest earlier week that has any; those who stay with their choice count too.
    """
    day = utc_date("created_at")
    dated = endorsements(scored.where("created_at IS NOT NULL"), keep=("created_at",))
    labels = [c.label for c in contenders]
    counts = dated.groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        *[F.count_if(F.col("stance") == F.lit(lab)).alias(n) for lab, n in zip(labels, _count_cols(labels))]
    )
    votes = counts.withColumn("to_stance", majority([F.col(n) for n in _count_cols(labels)], labels))
    earlier = F.lag("to_stance").over(Window.partitionBy("user_id").orderBy("week_start"))
    pairs = votes.withColumn("from_stance", earlier).where("from_stance IS NOT NULL")
    return pairs.groupBy("week_start", "from_stance", "to_stance").agg(F.count("*").alias("users"))


def state_tally(profiles: DataFrame, contenders: list[Contender], by: tuple[str, ...] = ()) -> DataFrame:
    """Per state with voters: voters per contender, winner and total."""
    labels = [c.label for c in contenders]
    ncols = _count_cols(labels)
    voters = profiles.where((F.col("stance") != F.lit(NEUTRAL)) & F.col("location").isNotNull())
    per_state = voters.groupBy(*by, "location").agg(
        *[F.count_if(F.col("stance") == F.lit(lab)).alias(n) for lab, n in zip(labels, ncols)],
        F.count(F.lit(1)).alias("total"),
    )
    return per_state.withColumn("winner", majority([F.col(n) for n in ncols], labels))


def state_winners(profiles: DataFrame, contenders: list[Contender]) -> DataFrame:
    return state_tally(profiles, contenders).select("location", "winner", "total")


def electoral_votes(winners: DataFrame, weights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weights of the states each winner took; every state is winner-take-all."""
    won = winners.join(weights.select(F.col("code").alias("location"), "votes"), "location")
    return won.groupBy(*by, F.col("winner").alias("candidate")).agg(
        F.sum("votes").cast("long").alias("electoral_votes")
    )


def tally_from_counts(endorse: DataFrame, weights: DataFrame, contenders: list[Contender], by: tuple[str, ...] = ()) -> DataFrame:
    """Electoral votes from (user_id, stance, location, n) rows, one tally for each ``by``."""
    profiles = user_profiles_from_counts(endorse, contenders, by)
    return electoral_votes(state_tally(profiles, contenders, by), weights, by)


def tallies_by_date(endorse: DataFrame, dates: list[dt.date], weights: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Electoral votes at the end of each of ``dates`` (as_of, candidate, electoral_votes).

    ``endorse`` has (user_id, stance, location, as_of, n) rows, n endorsements made on that date,
    which is one of ``dates``. Votes and home states change only on dates with endorsements of
    that user, so each user is looked at on those dates alone. States then add up who came and went.
    """
    days = endorse.groupBy("user_id").agg(F.collect_set("as_of").alias("days"))
    own = F.filter("days", lambda day: day >= F.col("as_of"))
    profiles = user_profiles_from_counts(endorse.join(days, "user_id").withColumn("as_of", F.explode(own)), contenders, by=("as_of",))
    until = F.lead("as_of").over(Window.partitionBy("user_id").orderBy("as_of"))
    voters = profiles.withColumn("until", until).where((F.col("stance") != F.lit(NEUTRAL)) & F.col("location").isNotNull())
    came, went = F.struct("as_of", F.lit(1).alias("n")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("n"))
    moves = voters.select("location", "stance", F.explode(F.array(came, went)).alias("move")).groupBy("location", "stance", "move.as_of").agg(F.sum("move.n").alias("n"))

    later = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: day >= F.col("as_of"))
    labels = [c.label for c in contenders]
    ncols = _count_cols(labels)
    states = moves.withColumn("as_of", F.explode(later)).groupBy("as_of", "location").agg(
        *[F.sum(F.when(F.col("stance") == F.lit(lab), F.col("n")).otherwise(F.lit(0))).alias(n) for lab, n in zip(labels, ncols)],
        F.sum("n").alias("total"),
    )
    winners = states.where("total > 0").withColumn("winner", majority([F.col(n) for n in ncols], labels))
    return electoral_votes(winners, weights, ("as_of",))


def electoral_tally(scored: DataFrame, weights: DataFrame, contenders: list[Contender]) -> DataFrame:
    return tally_from_counts(endorsements(scored).withColumn("n", F.lit(1)), weights, contenders)
