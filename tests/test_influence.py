"""Retweet influence against the exact solution of its linear equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civicpulse.operators.influence import retweet_influence

POSTS = "user_name string, rt_from string, text string"


def exact(pairs: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({n for pair in pairs for n in pair})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    step = np.zeros((n, n))
    for a, b in pairs:
        step[place[b], place[a]] = 1
    choices = step.sum(0)
    step = np.where(choices > 0, step / np.maximum(choices, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def ring_and_hub() -> list[tuple[str | None, str | None]]:
    """A ring, whose influence goes round for long, a hub that half of all retweet, and a relay."""
    rng = random.Random(4)
    posts: list[tuple[str | None, str | None]] = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    posts += [(f"u{i}", "hub") for i in range(40)] + [("relay", f"u{i}") for i in range(30)]
    posts += [(f"u{rng.randrange(60)}", f"u{rng.randrange(60)}") for _ in range(80)]
    return posts + posts[:20] + [("r1", "r1"), (None, "hub"), ("alone", None), ("Hub", "hub")]


def test_equals_the_exact_solution(spark):
    posts = ring_and_hub()
    found = {r.user_name: r.influence for r in retweet_influence(spark.createDataFrame([(*p, "t") for p in posts], POSTS)).collect()}
    wanted = exact({(a, b) for a, b in posts if a and b and a != b})
    assert found == pytest.approx(wanted, rel=1e-4)
    assert sum(found.values()) == pytest.approx(1)


def test_no_retweets(spark):
    assert retweet_influence(spark.createDataFrame([("a", None, "t"), ("b", "b", "t")], POSTS)).collect() == []
