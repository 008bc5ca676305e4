"""How safe an electoral tally is, if the same number of voters were drawn again.

Each state draws its voters anew from those it has, so the votes for one contender follow a
binomial distribution. The states' chances combine into the distribution of the lead in
electoral votes. Both are worked out exactly; only the tally of each state leaves Spark.
"""

from __future__ import annotations

from math import lgamma, log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.subject import Contender
from civicpulse.operators.election import state_tally

SPREAD = 12  # standard deviations beyond which a binomial count has no weight


def majority_chance(votes: int, voters: int) -> float:
    """The chance that more than half of ``voters`` draws hit one of ``votes`` among ``voters``."""
    if votes in (0, voters):
        return float(votes > 0)
    share = votes / voters
    reach = SPREAD * sqrt(voters * share * (1 - share)) + SPREAD
    low, high = max(voters // 2 + 1, int(votes - reach)), min(voters, int(votes + reach))
    if low > high:
        return 0.0
    if low > voters // 2 + 1:
        return 1.0
    at_low = lgamma(voters + 1) - lgamma(low + 1) - lgamma(voters - low + 1) + low * log(share) + (voters - low) * log(1 - share)
    count = np.arange(low, high)
    steps = np.log((voters - count) / (count + 1)) + log(share / (1 - share))
    return min(1.0, float(np.exp(at_low + np.concatenate([[0.0], np.cumsum(steps)])).sum()))


def lead_distribution(states: list[tuple[int, float, float]]) -> np.ndarray:
    """Chances of each lead of the first contender, from minus to plus all electoral votes.

    A state is its electoral votes and the chance of either contender to win it.
    """
    reach = sum(weight for weight, _, _ in states)
    chances = np.zeros(2 * reach + 1)
    chances[reach] = 1
    for weight, first, second in states:
        chances = first * np.roll(chances, weight) + second * np.roll(chances, -weight) + (1 - first - second) * chances
    return chances


def electoral_odds(profiles: DataFrame, weights: DataFrame, contenders: list[Contender]) -> DataFrame:
    """Each contender's mean electoral votes and chance to get more than the other:
    candidate, expected_votes, win_chance.

    ``profiles`` are users with vote and home state. A tied state goes to neither. Contenders
    without voters have a row of zeros.
    """
    tally = state_tally(profiles, contenders).join(weights.select(F.col("code").alias("location"), "votes"), "location")
    states = [(int(r["votes"]), majority_chance(r["n_0"], r["total"]), majority_chance(r["n_1"], r["total"])) for r in tally.collect()]
    chances = lead_distribution(states)
    half = len(chances) // 2
    wins = (chances[half + 1 :].sum(), chances[:half].sum())
    rows = [(c.label, float(sum(s[0] * s[1 + i] for s in states)), float(wins[i])) for i, c in enumerate(contenders)]
    return profiles.sparkSession.createDataFrame(rows, "candidate string, expected_votes double, win_chance double")
