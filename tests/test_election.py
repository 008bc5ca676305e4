"""The electoral roll-up on a hand-built set of scored posts."""

from __future__ import annotations

import datetime as dt

from civicpulse.functions.subject import Contender
from civicpulse.operators import election

PEOPLE = [Contender("ann", "AnnHQ", ("ann",)), Contender("bo", "BoHQ", ("bo",))]

# Invented users and posts: (user, location, subject, sentiment, posts).
ROWS = [
    ("u1", "CA", "ann", "positive", 2), ("u1", "CA", "bo", "positive", 1),
    ("u2", "CA", "ann", "positive", 1), ("u2", "TX", "ann", "positive", 1),
    ("u3", "CA", "bo", "positive", 1),
    ("u4", "TX", "bo", "positive", 1), ("u4", "NY", "ann", "negative", 3),
    ("u5", "FL", "ann", "positive", 1), ("u6", "FL", "bo", "positive", 1),
    ("u7", "NY", "ann", "positive", 1), ("u7", "NY", "bo", "positive", 1),
    ("u8", None, "ann", "positive", 1),
    (None, "CA", "bo", "positive", 4),
]
WEIGHTS = [("CA", "California", 55), ("TX", "Texas", 38), ("FL", "Florida", 29), ("NY", "New York", 28)]


def scored(spark):
    expanded = [(u, loc, s, lab) for u, loc, s, lab, n in ROWS for _ in range(n)]
    return spark.createDataFrame(expanded, "user_id string, location string, subject string, sentiment string")


def test_homes_votes_and_winners(spark):
    profiles = election.user_profiles(election.endorsements(scored(spark)), PEOPLE)
    homes = {r[0]: r[1] for r in election.user_home_state(profiles).collect()}
    assert homes == {"u1": "CA", "u2": "CA", "u3": "CA", "u4": "TX", "u5": "FL", "u6": "FL", "u7": "NY"}
    votes = {r[0]: r[1] for r in election.user_vote(profiles).collect()}
    assert votes == {"u1": "ann", "u2": "ann", "u3": "bo", "u4": "bo", "u5": "ann", "u6": "bo",
                     "u7": "neutral", "u8": "ann"}
    winners = sorted(tuple(r) for r in election.state_winners(profiles, PEOPLE).collect())
    assert winners == [("CA", "ann", 3), ("FL", "neutral", 2), ("TX", "bo", 1)]


def test_electoral_votes(spark):
    weights = spark.createDataFrame(WEIGHTS, "code string, name string, votes int")
    tally = dict(tuple(r) for r in election.electoral_tally(scored(spark), weights, PEOPLE).collect())
    assert tally == {"ann": 55, "bo": 38, "neutral": 29}
    assert sum(tally.values()) <= sum(w for _, _, w in WEIGHTS)


def test_tallies_by_date_follow_changed_votes(spark):
    """Made-up endorsements: a user changes the vote, then the state; a tie takes a vote away."""
    day = [dt.date(2028, 10, d) for d in range(1, 6)]
    contenders = [Contender(label="a", handle="a", keywords=["a"], account_id="1"), Contender(label="b", handle="b", keywords=["b"], account_id="2")]
    rows = [("1", "a", "NY", day[0], 1), ("1", "b", "NY", day[1], 2), ("1", "b", "CA", day[3], 4), ("2", "a", "CA", day[1], 1), ("2", "b", None, day[2], 1), ("3", "a", None, day[0], 1)]
    schema = "user_id string, stance string, location string, as_of date, n long"
    weights = spark.createDataFrame([("NY", "New York", 28), ("CA", "California", 54)], "code string, name string, votes int")
    endorse = spark.createDataFrame(rows, schema)
    got = {tuple(r) for r in election.tallies_by_date(endorse, day, weights, contenders).collect()}
    want = {(d, *r) for d in day for r in election.tally_from_counts(spark.createDataFrame([r for r in rows if r[3] <= d], schema), weights, contenders).collect()}
    assert got == want == {(day[0], "a", 28), (day[1], "b", 28), (day[1], "a", 54), (day[2], "b", 28), (day[3], "b", 54), (day[4], "b", 54)}
