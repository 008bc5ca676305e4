"""Phrase collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from civicpulse.llm.collocations import CollocationRules, collocations


def brute_force(docs, rules):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, rules.longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= rules.least]
        inside = {q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i : i + k]]}
        found = []
        for p in candidates:
            if p not in inside:
                cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[: rules.top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = [f"{c}{k}" for k in range(6) for c in ("a", "É", "-q", "Z")]
    fixed = ["New York City hall", "of the people by the", "ha ha ha ha ha ha", "once upon"]
    docs: list[tuple[str | None, str | None]] = [("en", None), ("en", ""), (None, "und und und"), ("xx", " \t.,")]
    for _ in range(150):
        text = "".join(rng.choice([rng.choice(fixed), *rng.choices(words, weights=range(1, 25), k=4)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(60)))
        docs.append((rng.choice(["en", "en", "de", None]), text))
    return docs


@pytest.mark.parametrize("seed,top,opening", [(1, 5, 8), (2, 40, 20), (3, 2000, 1)])
def test_equals_counting_every_phrase(spark, seed, top, opening):
    rules = CollocationRules(longest=5, least=4, top=top, opening=opening)
    docs = made_up(seed)
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, collocations(table, rules).collect())) == brute_force(docs, rules)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
