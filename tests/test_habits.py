"""Automation signs, electoral odds and word contrasts on small rows made up for this test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from civicpulse.functions.subject import Contender
from civicpulse.operators.automation import automation_signs
from civicpulse.operators.odds import electoral_odds, majority_chance
from civicpulse.operators.talking_points import talking_points

HALE, VOSS = Contender("hale", "Hale", ("hale",)), Contender("voss", "Voss", ("voss",))


def at(day: int, hour: int, minute: int = 0, second: float = 0) -> dt.datetime:
    return dt.datetime(2028, 10, day, hour, minute) + dt.timedelta(seconds=second)


def test_automation_signs(spark):
    rows = [("night", t, True, "Web") for t in (at(1, 22, 59), at(1, 23), at(2, 0, 30), at(2, 1, 0, 0.5), at(2, 5))]
    rows += [("twin", at(3, 4), False, "a"), ("twin", at(3, 4), False, "A"), ("twin", None, True, None)]
    rows += [("never", None, False, None), (None, at(1, 1), True, "x")]
    posts = spark.createDataFrame(rows, "user_id string, created_at timestamp, retweeted boolean, source string")
    found = {r[0]: tuple(r)[1:] for r in automation_signs(posts).collect()}
    assert found == {
        "night": (5, 1.0, 1, (1800.5 + 5400) / 2, 4),
        "twin": (3, pytest.approx(1 / 3), 2, 0.0, 1),
        "never": (1, 0.0, 0, None, 0),
    }


@pytest.mark.parametrize("votes,voters", [(0, 5), (5, 5), (1, 2), (2, 3), (3, 8), (51, 100), (40_100, 80_000)])
def test_majority_chance_equals_a_simulation(votes, voters):
    draws = np.random.default_rng(1).binomial(voters, votes / voters, 200_000)
    assert majority_chance(votes, voters) == pytest.approx((2 * draws > voters).mean(), abs=0.005)


def test_odds_equal_a_simulation(spark):
    states = {"A": (3, 2, 5), "B": (4, 4, 4), "C": (6, 0, 7), "D": (1, 2, 3), "none": (9, 0, 50)}
    voters = [(f"{s}{i}", "hale" if i < a else "voss", s) for s, (a, b, _) in states.items() for i in range(a + b)]
    voters = [(u, v, None if s == "none" else s) for u, v, s in voters] + [("x", "neutral", "A")]
    weights = spark.createDataFrame([(s, w) for s, (_, _, w) in states.items()], "code string, votes int")
    found = electoral_odds(spark.createDataFrame(voters, "user_id string, stance string, location string"), weights, [HALE, VOSS])
    rng, lead, gained = np.random.default_rng(2), 0, np.zeros(2)
    for a, b, weight in (v for s, v in states.items() if s != "none"):
        drawn = rng.binomial(a + b, a / (a + b), 400_000)
        wins = (2 * drawn > a + b), (2 * drawn < a + b)
        lead = lead + weight * (wins[0].astype(int) - wins[1])
        gained += [weight * w.mean() for w in wins]
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows["hale"] == (pytest.approx(gained[0], rel=0.01), pytest.approx((lead > 0).mean(), abs=0.005))
    assert rows["voss"] == (pytest.approx(gained[1], rel=0.01), pytest.approx((lead < 0).mean(), abs=0.005))


def test_odds_without_voters(spark):
    nobody = spark.createDataFrame([], "user_id string, stance string, location string")
    weights = spark.createDataFrame([("A", 3)], "code string, votes int")
    assert sorted(map(tuple, electoral_odds(nobody, weights, [HALE, VOSS]).collect())) == [("hale", 0.0, 0.0), ("voss", 0.0, 0.0)]


def test_talking_points(spark):
    rng = random.Random(6)
    posts = [(s, " ".join(rng.choices([s, "tax", "Jobs!", "#war", "peace", "a", "B"], weights=[5, 1, 3 if s == "hale" else 1, 1, 2, 2, 2], k=4))) for s in rng.choices(["hale", "voss"], k=200)]
    sets = [(s, {w.strip("!#").lower() for w in text.split()} - {"hale", "voss"}) for s, text in posts]
    wanted = {}
    for s in ("hale", "voss"):
        ours, theirs = [w for t, w in sets if t == s], [w for t, w in sets if t != s]
        scores = []
        for word in set().union(*ours):
            a, b = sum(word in w for w in ours), sum(word in w for w in theirs)
            cells = [a + 0.5, len(ours) - a + 0.5, b + 0.5, len(theirs) - b + 0.5]
            scores.append((-(math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])) / math.sqrt(sum(1 / c for c in cells)), word, a))
        wanted |= {(s, word): (a, pytest.approx(-score)) for score, word, a in sorted(scores)[:3]}
    found = talking_points(spark.createDataFrame(posts, "subject string, text string"), [HALE, VOSS], 3)
    assert {(r.subject, r.word): (r.posts, r.score) for r in found.collect()} == wanted
    assert talking_points(spark.createDataFrame([], "subject string, text string"), [HALE, VOSS]).collect() == []
